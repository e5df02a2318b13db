"""Small hand-built tables for edge-case tests.

All names, ids, e-mail addresses and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from mailpulse.sources.schemas import CAMPAIGN_SCHEMA, EVENT_SCHEMA, USER_SCHEMA

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def campaign(cid, name, sent=50, open_=50, click=50, unsub=50, team="NA_SEA_GROWTH", category="Webinar",
             start="2025-03-01", end="2025-03-31"):
    return (cid, name, "agenda", category, sent, open_, click, unsub, team, start, end, "Product")


def event(cid, name, user=1, status=1, ts=T0, ingested=None, rt=10, team="NA_SEA_GROWTH", kind="open",
          product="Product", date="2025-03-03"):
    return (cid, name, user, "someone", date, team, status, kind, product, rt, ts, ingested or ts)


def user(uid, name="Ann Example", email=None, country="United States", state="Ohio", tz="America/New_York",
         activity=3, device="mobile"):
    return (uid, name, email or f"user{uid}@example.test", country, state, tz, activity, device)


def campaigns_df(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_SCHEMA)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USER_SCHEMA)


def feeds(spark, sent=(), opens=(), clicks=(), unsubscribes=()):
    return {
        "sent": events_df(spark, list(sent)),
        "open": events_df(spark, list(opens)),
        "click": events_df(spark, list(clicks)),
        "unsubscribe": events_df(spark, list(unsubscribes)),
    }


def statuses(cid, name, values, user_id=1):
    return [event(cid, name, user=user_id, status=s) for s in values]
