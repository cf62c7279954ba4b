"""Finding credentials in text, and telling live ones from copied examples.

Every string that could be a credential is hashed, and the hashes are counted
over the whole corpus by distinct repositories and owners.  A string that many
owners have, or a few owners in many repositories, is an example from some
manual.  One that a single owner has looks live, however many of the owner's
repositories share it, and is then also reported where it stands without a
telling word before it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import by_text, match, small_batches, stored, whole_text

# A failing match still uses up its text, so the lengths are checked after the match.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Any other string that an assigned value could be.
BARE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
NAMED_BITS = 26  # bits of a hash that tell, before the join, which bare strings may be known: a bitmap of 8 MB
KINDS = ["assign", "access", "hex", "bare"]

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.binary())])
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, hash: binary>>"


def value(found: str) -> str:
    """A credential without the full stops of its sentence."""
    short = found.rstrip(".")
    return short if len(short) >= 8 else found


def digest(found: str) -> bytes:
    return hashlib.sha256(found.encode()).digest()[:16]


def place(hashed: bytes) -> int:
    """Where the bitmap of named values has this hash."""
    return int.from_bytes(hashed[:4]) >> 32 - NAMED_BITS


def named(text: str) -> list[tuple[int, int, int, bytes]]:
    """What the patterns find: start, kind, end and hash."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(a, k, b, digest(value(s))) for a, k, b, s in found]


def bare(text: str) -> Iterator[tuple[int, str]]:
    """Strings that could be a value standing alone: whole runs, what follows a name and =, and parts between dots."""
    for m in BARE.finditer(text):
        start, run = m.start(), m[0]
        yield start, value(run)
        name, equals, rest = run.partition("=")
        if equals and len(rest) >= 8:
            yield start + len(name) + 1, value(rest)
        if "." in run.rstrip("."):
            for part in run.split("."):
                if len(part) >= 8:
                    yield start, part
                start += len(part) + 1


def candidates(text: str, known: bytes) -> list[dict]:
    """All strings that could be credentials, by start and then kind.  Ends are exclusive.

    Bare ones are left out if the bitmap ``known`` shows that no pattern finds them anywhere.
    """
    found, starts, ends = named(text), [], []
    for a, _, b, _ in sorted(found):  # the stretches that they cover
        if ends and a < ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    alone = set()
    for start, s in bare(text):
        hashed = digest(s)
        at = place(hashed)
        if not known[at >> 3] >> (at & 7) & 1:
            continue
        after = bisect_right(ends, start)
        if after == len(ends) or starts[after] >= start + len(s):
            alone.add((start, 3, start + len(s), hashed))
    return [{"kind": KINDS[k], "start": a, "end": b, "hash": h} for a, k, b, h in sorted([*found, *alone])]


def named_bitmap(docs: DataFrame) -> bytes:
    """A bit for each value that the patterns find in any text, by its hash; its size is fixed."""
    places = by_text(lambda t: list({place(h) + 1 for *_, h in named(t)}), pa.list_(pa.int64()), "array<long>")
    found = docs.select(F.explode(places(whole_text())).alias("place"))
    blocks = found.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    known = bytearray(1 << NAMED_BITS - 3)
    for block, bits in blocks.collect():
        known[(block - 1) * len(bits) : block * len(bits)] = bits
    return bytes(known)


def ownership(spans: DataFrame, example_owners: int, example_repositories: int) -> DataFrame:
    """Each candidate hash with its distinct repositories and owners, and whether it is an example."""
    places = spans.groupBy("hash", "owner", "repository").agg(F.count("*").alias("times"),
                                                              F.max(F.col("kind") != "bare").alias("named"))
    owners = places.groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.max("named").alias("named"))
    return owners.groupBy("hash").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"), F.max("named").alias("named"),
    ).withColumn("example", (F.col("owners") >= example_owners) | (F.col("owners") > 1) & (F.col("repositories") >= example_repositories))


def find_secrets(docs: DataFrame, folder: str, example_owners: int = 5, example_repositories: int = 10) -> DataFrame:
    """List the credentials of every whole text.

    ``docs`` has doc_id, text, owner and repository.  Returns doc_id, the
    counts n_assign, n_access and n_hex of the spans that the patterns find,
    base_sha256 (of those spans), spans (kind:start:end in code points, end
    exclusive, by start and then kind, comma-joined), and n_live and n_example
    (how many of the spans look live, or are copied by ``example_owners`` or
    more, or by several into ``example_repositories`` or more).  Beside the patterns' spans, ``spans`` has the kind bare: a string
    that the patterns find in another document, standing alone here, unless
    it is an example.

    A null text is empty.  A null owner or repository counts as one of its
    own.  Repeated rows give repeated results.  ``folder`` is a new folder
    for what was found.  Texts are searched twice: first for the values that
    the patterns find, then for all their copies.
    """
    small_batches(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(named_bitmap(docs))
    search = by_text(lambda t: candidates(t, known.value), pa.list_(SPAN), SPANS_TYPE)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository",
                              search(whole_text()).alias("found")), f"{folder}/found")
    spans = rows.select("row", "owner", "repository", F.inline("found"))
    judged = match(spans, ownership(spans, example_owners, example_repositories), ["hash"])
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    shown = (F.col("kind") != "bare") | (F.col("named") & ~F.col("example"))
    listed = judged.filter(shown).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", order.alias("order"), "kind", "end", "example"))).alias("spans"))
    full = match(rows.select("row", "doc_id"), listed, ["row"])
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda s: s.kind != "bare")
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda keep: F.size(F.filter(spans, keep)).cast("long")
    of_kind = lambda kind: count(lambda s: s.kind == kind).alias(f"n_{kind}")
    return full.select(
        "doc_id",
        *map(of_kind, KINDS[:3]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"),
        count(lambda s: ~s.example).alias("n_live"), count(lambda s: s.example).alias("n_example"))
