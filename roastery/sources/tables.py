"""Writing and re-reading stored tables.

A stored table cuts the lineage of a long plan: later jobs read the written
files instead of recomputing the chain, and a lost executor costs only the
tasks of the current stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what a failed attempt left."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def create_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Create ``database`` and save each DataFrame as a table in it; tables that exist stay as they are.

    Returns one row for each table and column, read from the tables:
    table_name, column_position (from 1), column_name, data_type and
    filled_rows, in that order of rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    filled = []
    for name, df in tables.items():
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            df.write.format("parquet").saveAsTable(f"`{database}`.`{name}`")
        table = spark.table(f"`{database}`.`{name}`")
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("column_position"), F.lit(column).alias("column_name"),
                            F.lit(kind).alias("data_type"), F.count(F.col(column)).alias("filled_rows"))
                   for i, (column, kind) in enumerate(table.dtypes, 1)]
        filled.append(table.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.union, filled).orderBy("table_name", "column_position")
