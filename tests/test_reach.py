"""Questions about mixes of campaigns, answered from stored summaries. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame

from builders import event, events_df
from mailpulse.operators import reach

JAN, FEB, MAR = (dt.date(2025, month, 1) for month in (1, 2, 3))


def _sent(spark, reached: dict[int, dict[dt.date, range]]):
    """Two rows for every contact that a campaign reached on a day, and rows that don't count."""
    rows = [
        event(c, "A", user=u, ts=dt.datetime.combine(day, dt.time(hour)))
        for c, days in reached.items() for day, users in days.items() for u in users for hour in (0, 23)
    ]
    noise = [event(1, "A", user=900, status=0), event(None, "A", user=901), event(1, "A", user=None), event(1, "A", user=902, ts=None, ingested=MAR)]
    return events_df(spark, rows + [tuple(dt.datetime(2025, 3, 1) if v is MAR else v for v in row) for row in noise])


def test_mixes_of_campaigns_in_a_period(spark, scratch_dir):
    sent = _sent(spark, {1: {JAN: range(0, 60), FEB: range(50, 80)}, 2: {JAN: range(40, 100)}, 3: {JAN: range(45, 50), MAR: range(0, 100)}})
    summaries = reach.store_daily_reach(sent, os.path.join(scratch_dir, uuid.uuid4().hex))
    asked = {
        "A": (JAN, JAN, [1], []), "A in two months": (JAN, FEB, [1], []), "A and B": (JAN, JAN, [1, 2], []),
        "A and B but not C": (JAN, FEB, [1, 2], [3]), "A but not B or C": (JAN, MAR, [1, 1], [2, 3]),
        "none in that time": (FEB, FEB, [1, 2], []), "unknown campaign": (JAN, MAR, [1, 77], []), "not an unknown one": (JAN, JAN, [1], [77]),
    }
    questions = reduce(DataFrame.unionByName, [reach.question(spark, name, *q) for name, q in asked.items()])
    got = {r.question: r.reached for r in reach.mix_reach(summaries, questions).collect()}
    assert got == {
        "A": 60, "A in two months": 80, "A and B": 20, "A and B but not C": 35, "A but not B or C": 0,
        "none in that time": 0, "unknown campaign": 0, "not an unknown one": 60,
    }


def test_large_audiences_are_estimated_closely(spark):
    summaries = spark.range(400_000).selectExpr(
        "id % 2 + 1 AS campaign_id", "1 AS event_status", "(id div 2) + 60000 * (id % 2) AS user_id", "timestamp '2025-01-05 12:00:00' AS event_ts"
    )
    daily = reach.daily_reach(summaries)
    row = reach.monthly_reach_beside(daily, reach.busiest_campaign(daily)).where("campaign_id = 2").first()
    assert abs(row.reached - 200_000) < 0.05 * 200_000
    assert abs(row.also_b - 140_000) < 0.02 * 260_000 and abs(row.not_b - 60_000) < 0.02 * 260_000
