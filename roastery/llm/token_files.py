"""Token files: a corpus as one long array of token ids, cut into files.

A file holds, one after the other: the ids of its documents in ascending
order of document id; the document ids; where each document's ids end; and a
fixed footer.  Both lists are sorted, so they are stored Elias-Fano coded, at
a few bits for each document, and any document is found without a table of
64-bit offsets.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as stores
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.elias_fano import EliasFano
from roastery.llm.text import small_batches, stored, to_batch, whole_text
from roastery.llm.tokenizer import WordEncoder

MAGIC = b"TOKENEF1"
FOOTER = struct.Struct("<QQQqQ8s")  # bytes of ids, bytes of an id, documents without id, smallest id, tokens, magic
MANIFEST = pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()),
                      ("n_tokens", pa.int64())])
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder that a worker keeps from task to task."""
    return WordEncoder(path)


class TokenFileWriter:
    """Writes one token file; document boundaries stay in memory until it closes."""

    def __init__(self, folder: str, dtype: np.dtype):
        self.file = f"{folder}/{uuid.uuid4().hex}.tokens"  # a repeated task writes a new file
        store, path = stores.FileSystem.from_uri(self.file)
        self.out, self.dtype = store.open_output_stream(path), dtype
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.no_id = self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.tokens += len(ids) // self.dtype.itemsize
        self.ends.append(self.tokens)
        if doc_id is None:
            self.no_id += 1
        else:
            self.doc_ids.append(doc_id)

    def close(self) -> list:
        first = self.doc_ids[0] if self.doc_ids else 0
        self.out.write(EliasFano.encode([d - first for d in self.doc_ids]).to_bytes())
        self.out.write(EliasFano.encode(self.ends).to_bytes())
        size = self.dtype.itemsize
        self.out.write(FOOTER.pack(self.tokens * size, size, self.no_id, first, self.tokens, MAGIC))
        self.out.close()
        return [self.file, len(self.ends), self.tokens]


class TokenFile:
    """A token file opened for reading, whole or one document at a time."""

    def __init__(self, file: str):
        store, path = stores.FileSystem.from_uri(file)
        self.data = store.open_input_file(path)
        size = self.data.size()
        self.data.seek(size - FOOTER.size)
        n_bytes, width, self.no_id, self.first, self.tokens, magic = FOOTER.unpack(self.data.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{file} is not a token file")
        self.dtype = np.dtype(f"<u{width}")
        self.data.seek(n_bytes)
        lists = self.data.read(size - FOOTER.size - n_bytes)
        self.doc_ids, at = EliasFano.from_bytes(lists)
        self.ends, _ = EliasFano.from_bytes(lists, at)

    def ids(self, i: int) -> np.ndarray:
        """The ids of the i-th document of the file."""
        start = self.ends.select(i - 1) if i else 0
        self.data.seek(start * self.dtype.itemsize)
        return np.frombuffer(self.data.read((self.ends.select(i) - start) * self.dtype.itemsize), self.dtype)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, first place in the file, and token ids, in order."""
        doc_ids = [None] * self.no_id + [self.first + int(d) for d in self.doc_ids.decode()]
        self.data.seek(0)
        start = 0
        for doc_id, end in zip(doc_ids, self.ends.decode().tolist()):
            yield doc_id, start, np.frombuffer(self.data.read((end - start) * self.dtype.itemsize), self.dtype)
            start = end


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      file_tokens: int = 1 << 28) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write token files in ascending order of doc_id.

    Returns the manifest: part and piece (the files' order), file, n_docs,
    n_tokens.  Only files that it names belong to the result; a task that is
    run again writes a file of its own.  A null text has only the end id;
    documents without doc_id come first, in the order of their texts; rows
    with an equal doc_id stay side by side.  An empty table has no files.
    """
    small_batches(docs.sparkSession)
    store, path = stores.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        end, part, piece, out = words.packed([end_id]), TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                out = out or TokenFileWriter(f"{folder}/files", words.dtype)
                out.add(doc_id, words.ids(text.as_py()) + end)
                if out.tokens >= file_tokens:
                    yield to_batch([[part, piece, *out.close()]], MANIFEST)
                    piece, out = piece + 1, None
        if out:
            yield to_batch([[part, piece, *out.close()]], MANIFEST)

    store.create_dir(f"{path}/files")
    ordered = (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    manifest = ordered.mapInArrow(write, "part int, piece int, file string, n_docs long, n_tokens long")
    return stored(manifest, f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every document back from the files of a manifest.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers).
    """
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                rows = []
                for doc_id, start, ids in TokenFile(file).documents():
                    rows.append([doc_id, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())])
                    if len(rows) == 4096:
                        yield to_batch(rows, READ)
                        rows = []
                if rows:
                    yield to_batch(rows, READ)

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
