"""Visits to the web shop while events arrive, and the errors before purchases.  All events are made up."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from roastery import schemas
from roastery.operators import visits

START = dt.datetime(2024, 3, 1, 9)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def event(number, minutes, user, kind="view", value=1.0):
    return number, None if minutes is None else at(minutes), user, kind, value, None


def deliver(spark, landing, *events):
    spark.createDataFrame(list(events), schemas.SHOP_EVENTS).coalesce(1).write.mode("append").parquet(landing)


def visits_of(found):
    return sorted((r.user_id, (r.started_at - START).total_seconds() / 60, (r.ended_at - START).total_seconds() / 60,
                   r.events, r.errors, r.purchases, float(r.spent)) for r in found.collect())


@pytest.mark.parametrize("bucket_seconds", [60, 600, 10**7])
def test_latest_error_is_found_in_any_bucket(spark, bucket_seconds):
    rng = random.Random(5)
    rows = [event(rng.randrange(300), rng.choice([None, *range(90)]), rng.choice([None, 1, 1, 1, 2, 3]),
                  rng.choice(["error", "purchase", "view", None])) for _ in range(400)]  # times and ids repeat
    expected = Counter()
    for number, time, user, kind, *_ in rows:
        if kind == "purchase":
            before = [(e[1], e[0]) for e in rows if e[3] == "error" and None not in (user, time, e[1]) and e[2] == user and (e[1], e[0]) < (time, number)]
            error_ts, error_id = max(before, default=(None, None))
            expected[number, user, time, error_id, error_ts, None if error_ts is None else (time - error_ts).total_seconds()] += 1
    found = visits.last_error_before_purchase(spark.createDataFrame(rows, schemas.SHOP_EVENTS), bucket_seconds)
    assert Counter((r.event_id, r.user_id, r.ts, r.error_id, r.error_ts, r.seconds_since_error) for r in found.collect()) == expected
    assert len(expected) > 50


def test_no_events(spark):
    assert visits.last_error_before_purchase(spark.createDataFrame([], schemas.SHOP_EVENTS)).count() == 0
