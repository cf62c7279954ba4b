"""Quality rules from compression.

Text that zstandard shrinks far more than prose repeats itself; text that it
hardly shrinks is random characters.  Both are judged on the whole document
and on chunks of up to 4 KB, with limits that depend on length, since longer
texts compress better.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import by_text, small_batches, whole_text

CHUNK = 4096
LEVEL = 3

# Bytes from which a band holds; lowest and highest ratio of text to compressed size.
# Random base64 text, at 6 bits a character, stays below 1.34, and below 1.3 up to 2 KB.
BANDS = [(0, 0.0, 6.0), (512, 1.3, 6.0), (2048, 1.5, 8.0), (8192, 1.5, 10.0), (65536, 1.5, 14.0)]
# The share of a document's bytes that may lie in chunks outside the band of their size.
CHUNKS_OUTSIDE = 0.3

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
          "ratio": "double", "chunks_outside": "double", "compression_ok": "boolean"}
KINDS = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def ratio(data: bytes) -> float:
    return len(data) / len(compressor().compress(data)) if data else 0.0


def in_band(data: bytes, found: float) -> bool:
    _, low, high = BANDS[bisect_right(BANDS, (len(data), float("inf"))) - 1]
    return low <= found <= high


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, total, done = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            total += i + 3 - max(i, done)
            done = i + 3
    return total


def measures(text: str) -> dict:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else []
    chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]  # the last one may be shorter
    outside = sum(len(c) for c in chunks if not in_band(c, ratio(c))) / max(1, len(data))
    whole = ratio(data)
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(data) - len(data.translate(None, SPACES))),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "ratio": whole,
        "chunks_outside": outside,
        "compression_ok": in_band(data, whole) and outside <= CHUNKS_OUTSIDE,
    }


def judge_compression(docs: DataFrame) -> DataFrame:
    """Measure every whole text and say whether to keep it.

    Returns doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines
    and n_repeat_words, the compression figures, base_failed (fewer than 50
    words, or more than half of them in repeated three-word windows) and
    kept.  A null text is an empty one, and fails.  Rows are judged one by
    one, so repeated rows give repeated results.
    """
    small_batches(docs.sparkSession)
    kind = pa.struct([(n, KINDS[t]) for n, t in FIELDS.items()])
    measure = by_text(measures, kind, ", ".join(f"{n} {t}" for n, t in FIELDS.items()))
    rows = docs.select("doc_id", measure(whole_text()).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return rows.withColumns({"base_failed": failed, "kept": ~failed & F.col("compression_ok")})
