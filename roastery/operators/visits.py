"""What happened to visitors of the web shop before they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def last_error_before_purchase(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each purchase with the latest error that its user saw before it.

    Returns event_id, user_id, ts and value of the purchase, error_id,
    error_ts and seconds_since_error.  Events of the same time are in order
    of event_id.  Purchases without user or time have no known error.
    Repeated purchases give repeated rows.

    A user's events are searched in buckets of time, and each bucket hands
    its latest error on to those after it.  So a user with a large share of
    all events is spread over many tasks; only one row for each bucket meets
    in one.
    """
    known = "user_id IS NOT NULL AND ts IS NOT NULL"
    error = F.when(F.col("event_type") == "error", F.struct("ts", "event_id"))
    bucket = F.floor(F.unix_seconds("ts") / bucket_seconds)
    rows = events.where("event_type IN ('error', 'purchase')").select("event_id", "user_id", "ts", "value", "event_type")
    placed = rows.where(known).withColumn("bucket", bucket)

    earlier = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("user_id", "bucket").agg(F.max(error).alias("latest"))
               .select("user_id", "bucket", F.last("latest", ignorenulls=True).over(earlier).alias("carried")))
    # An error with the very time and id of a purchase comes after it.
    so_far = Window.partitionBy("user_id", "bucket").orderBy("ts", "event_id", F.desc("event_type"))
    purchases = placed.withColumn("error", F.last(error, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))).where("event_type = 'purchase'")
    found = purchases.join(carried, ["user_id", "bucket"], "left").withColumn("error", F.coalesce("error", "carried"))

    unplaced = rows.where(f"event_type = 'purchase' AND NOT ({known})").withColumn("error", F.lit(None).cast(found.schema["error"].dataType))
    columns = ["event_id", "user_id", "ts", "value", "error"]
    return found.select(columns).union(unplaced.select(columns)).select(
        "event_id", "user_id", "ts", "value", F.col("error.event_id").alias("error_id"), F.col("error.ts").alias("error_ts"),
        F.floor((F.unix_micros("ts") - F.unix_micros("error.ts")) / 1_000_000).alias("seconds_since_error"))
