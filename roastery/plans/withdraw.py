"""Taking back delivered files, as if they had never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators.current import upsert_current_sales
from roastery.operators.feed import feed_file_reconciliation
from roastery.plans.publish import POINTER, published_version
from roastery.schemas import SALES
from roastery.sources import files
from roastery.sources.loads import load_sales
from roastery.sources.tables import read_table, store, write_table


def mismatched_files(batches: DataFrame, sales: DataFrame) -> DataFrame:
    """The names of the files that hold more or fewer rows than declared."""
    return feed_file_reconciliation(batches, sales).where("status = 'mismatch'").select("source_file")


def withdraw_files(sales: DataFrame, names: DataFrame, root: str, run_id: str) -> None:
    """Rebuild the current sales under ``root`` without the files in ``names``.

    ``sales`` are all delivered rows as they came, ``names`` has the column
    source_file; unknown and repeated names change nothing.  The withdrawn
    rows go to a quarantine table, then the current sales are written beside
    the old ones, and a pointer replaced in one rename makes readers change
    over.  A run that stops before that leaves the old table in place.
    """
    spark, version = sales.sparkSession, f"v-{run_id}"
    folder = f"{root.rstrip('/')}/{version}"
    # Once stored, the few names have a known size, and the sales meet them without a shuffle.
    names = store(names.select("source_file").distinct(), f"{folder}/names")
    write_table(sales.join(names, "source_file", "left_semi").select(sales.columns), f"{folder}/quarantine")
    kept = sales.join(names, "source_file", "left_anti")
    write_table(upsert_current_sales(load_sales(kept)), f"{folder}/current_sales")
    files.write_text(spark, f"{root.rstrip('/')}/{POINTER}", version)


def read_current_sales(spark: SparkSession, root: str) -> DataFrame:
    """The current sales that the last finished run left."""
    return read_table(spark, f"{root.rstrip('/')}/{published_version(spark, root)}/current_sales", SALES)
