"""How sales changed: every version that counted, and the difference between two published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators.current import version_struct

VALUES = ["sale_date", "product_id", "quantity", "customer_id", "total_amount", "rating"]
RANGE_WIDTH = 1 << 20  # sale ids that are compared by one digest


def sale_history(sales: DataFrame) -> DataFrame:
    """Each version of a sale with the time in which it counted.

    Of the rows that arrive for a sale at one moment only the greatest can
    count, so copies are combined before they are shuffled.  A version that
    repeats the values before it opens no new row.  valid_to is NULL while a
    version still counts.  Order: sale_id, version.
    """
    moments = sales.groupBy("sale_id", "ingested_at").agg(F.max(version_struct()).alias("v")).select("sale_id", "v.*")
    in_time = Window.partitionBy("sale_id").orderBy("ingested_at")
    values = F.struct(*VALUES)
    new = F.lag(values).over(in_time).isNull() | ~values.eqNullSafe(F.lag(values).over(in_time))
    return (moments.withColumn("new", new).where("new")
            .select("sale_id", F.row_number().over(in_time).alias("version"), *VALUES, "source_file",
                    F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_time).alias("valid_to"))
            .orderBy("sale_id", "version"))


def version_changes(older: DataFrame, newer: DataFrame, range_width: int = RANGE_WIDTH) -> DataFrame:
    """What turns one published sales table into another.

    Both tables have one row per sale.  They are first compared by a digest
    for each range of sale ids; only the sales of ranges that differ are then
    read again and joined.  change is added, removed or changed;
    changed_columns names the columns that differ, and the others hold the
    newer values.  Order: sale_id.
    """
    part = F.floor(F.col("sale_id") / range_width)
    older, newer = (df.select("sale_id", *VALUES, part.alias("part")) for df in (older, newer))
    digest = F.xxhash64("sale_id", *VALUES)

    def digests(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(F.col("part").alias(f"{side}_part")).agg(
            F.struct(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftright(digest, 8).cast("decimal(38,0)")),
                     F.min("sale_id").alias("first")).alias(side))

    differing = (digests(older, "old").join(digests(newer, "new"), F.col("old_part") == F.col("new_part"), "full")
                 .where(~F.col("old").eqNullSafe(F.col("new"))))
    # Mostly the latest sales differ. Parquet skips those before them, as far as the stored sales are in order of their ids.
    first = differing.agg(F.min(F.least("old.first", "new.first"))).scalar()
    # One row for each range, so both tables meet it without a shuffle.
    parts = F.broadcast(differing.select(F.coalesce("old_part", "new_part").alias("part")))
    old, new = (df.where(F.col("sale_id") >= first).join(parts, "part", "left_semi").select("sale_id", F.struct(*VALUES).alias(side))
                for df, side in ((older, "old"), (newer, "new")))
    changed = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in VALUES]), F.isnotnull)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    # Sorting reads its input twice, first to find the bounds of its partitions. So the few changes are shuffled before, not joined twice.
    return (old.join(new, "sale_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("sale_id", change.alias("change"), F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "new.*")
            .repartition("sale_id").orderBy("sale_id"))
