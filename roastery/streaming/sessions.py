"""Visits to the web shop, found while its events arrive.

Spark keeps each user's open visits as state.  An event that comes late still
joins its visit, or closes the gap between two, as long as the watermark has
not passed them; then the visit is over, is written once and leaves the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.schemas import MONEY

# Merges each task's events into visits before the shuffle, so that a user with a large share of
# all events (one account for all anonymous visitors, say) sends visits and not single events.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def user_sessions(events: DataFrame, gap: str, lateness: str) -> DataFrame:
    """The visits in a stream of events: a user's events with no pause longer than ``gap``.

    Returns user_id, started_at, ended_at (times of the first and last
    event), events, errors, purchases and spent.  An event that is delivered
    again counts once.  Events without user or time belong to no visit.
    Events may come up to ``lateness`` after newer ones.
    """
    events.sparkSession.conf.set(MERGE_EARLY, "true")
    placed = events.where("user_id IS NOT NULL AND ts IS NOT NULL").withWatermark("ts", lateness)
    visits = placed.dropDuplicatesWithinWatermark(events.columns).groupBy("user_id", F.session_window("ts", gap).alias("visit")).agg(
        F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "error").alias("errors"), F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.sum(F.when(F.col("event_type") == "purchase", F.col("value").cast(MONEY))).alias("spent"))
    return visits.select("user_id", F.col("visit.start").alias("started_at"), "ended_at", "events", "errors", "purchases",
                         F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("spent"))
