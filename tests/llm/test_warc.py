"""Archives: exact round trips and revisits."""

import base64
import gzip
import hashlib
import io
from collections import Counter, defaultdict

from roastery.llm import warc

# Pages made up for the test; the payloads hold what could end a header or a record.
HTML = ["<p>a</p>", "x\r\n\r\ny\r\n\r\n", None, "", "é" * 900_000, "<p>a</p>", "\r\n\r\n", "WARC/1.1\r\n\r\n"]


def test_pages_survive_the_round_trip(spark, folder):
    rows = [(i, f"http://e.example/{i} \r\nx: ü", h, 1) for i, h in enumerate(HTML * 3)]
    rows += [rows[0], rows[9], (None, None, "alone", 1), (None, None, "<p>a</p>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first int")
    first = defaultdict(list)
    for page_id, _, html, _ in rows:
        first[html or ""].append(page_id)
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        low = min((p for p in first[html or ""] if p is not None), default=None)
        again = low is not None and page_id != low and len(data) >= 3
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if again else "response", low if again else None))
    files = warc.write_archives(pages, f"{folder}/a", least_bytes=3, archive_bytes=100_000)
    index = warc.normalise_archives(files, f"{folder}/b")
    found = warc.read_records(index).drop("url").collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    one = index.first()
    with open(one.file.removeprefix("file:"), "rb") as f:
        f.seek(one.offset)
        assert gzip.decompress(f.read(one.length)).startswith(b"WARC/1.1\r\n")
    assert warc.read_records(warc.normalise_archives(warc.write_archives(pages.limit(0), f"{folder}/c"), f"{folder}/d")).count() == 0


def test_archives_of_many_members_are_read_too():
    records = [warc.record(i, None, b"x" * i, "D", None) for i in range(5)]
    archive = warc.Inflated(io.BytesIO(b"".join(map(gzip.compress, records))))
    for r in records:
        header = archive.header()
        assert header + b"".join(archive.pieces(int(warc.header_value(header, "Content-Length")) + 4)) == r
    assert archive.header() is None
