"""Word rules and Arrow helpers that several text jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space, which is also where
# bytes.split() cuts UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Texts are handed to Python in batches of this many rows, so that a batch of
# long documents stays within a worker's memory.
ROWS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Bound the batches, and let Python workers find this package where the session found it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as an empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def by_text(compute: Callable[[str], object], kind: pa.DataType, spark_type: str) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to every text of a batch."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([compute(t.as_py() or "") for t in texts], kind)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, spark_type)


def match(left: DataFrame, right: DataFrame, names: list[str], how: str = "left") -> DataFrame:
    """Join on equal values, nulls being equal too; ``names`` stay once, as on the left."""
    own = {n: f"right {n}" for n in names}
    right = right.withColumnsRenamed(own)
    equal = [F.col(n).eqNullSafe(F.col(f"`{o}`")) for n, o in own.items()]
    return left.join(right, equal, how).drop(*own.values())


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from the files, and a lost executor repeats only its own part."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(make: Callable[[dict[str, list]], Iterator[list]], kind: pa.Schema, rows: int = 4096):
    """Turn a generator of row values over column lists into a function for mapInArrow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = []
        for batch in batches:
            for row in make(batch.to_pydict()):
                held.append(row)
                if len(held) == rows:
                    yield to_batch(held, kind)
                    held = []
        if held:
            yield to_batch(held, kind)

    return run


def to_batch(rows: list[list], kind: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
