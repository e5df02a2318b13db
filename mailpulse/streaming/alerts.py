"""Alerts on mails that nobody opened in time, from the sent and open feeds read as streams.

A missing open is known only once every open that could still count has
arrived. So each micro-batch moves a horizon: the send time before which all
rows of both feeds must be in, as told by the arrival times seen so far. The
mails that the horizon passes are judged then, once, whether or not any further
row of theirs arrives. Rows are stored by day, and a judgement reads only the
few days it is about.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive, utc_date
from mailpulse.sources.tables import tag_feeds
from mailpulse.streaming.feeds import LATE_AFTER_MICROS, BatchLog, on_time, run_to_end

MAIL = ["campaign_id", "user_id"]


def unopened(rows: DataFrame, sent_between: Column, open_within: dt.timedelta) -> DataFrame:
    """Mails among the sent ``rows`` for which ``sent_between`` holds and no open follows within the time."""
    mails = rows.where((F.col("feed") == "sent") & sent_between).select(*MAIL, F.col("event_ts").alias("sent_at")).distinct()
    opens = rows.where(F.col("feed") == "open").select(*MAIL, F.col("event_ts").alias("opened_at"))
    in_time = F.col("opened_at").between(F.col("sent_at"), F.col("sent_at") + F.lit(open_within))
    m, o = mails.alias("m"), opens.alias("o")
    same = [F.col(f"m.{c}") == F.col(f"o.{c}") for c in MAIL]
    return m.join(o, [*same, in_time], "left_anti")


def streaming_unopened_mail_alerts(
    spark: SparkSession, feeds: dict[str, DataFrame], state_dir: str, open_within: dt.timedelta = dt.timedelta(days=2)
) -> DataFrame:
    """(campaign_id, user_id, sent_at) of every delivered mail that was not opened within ``open_within``.

    Only status-1 rows that arrived within a day count. A mail is judged once both
    feeds have gone on for ``open_within`` and a day after it, so no counted open can
    still be missing; feeds are expected in order of arrival. Each alert is logged
    once; a run started again goes on where the last one stopped.
    """
    rows_log = BatchLog(os.path.join(state_dir, "rows"))
    clock_log = BatchLog(os.path.join(state_dir, "clock"))
    alert_log = BatchLog(os.path.join(state_dir, "alerts"))
    wait = open_within + dt.timedelta(microseconds=LATE_AFTER_MICROS)
    kinds = {kind: feeds[kind] for kind in ("sent", "open")}

    def horizon(clock: DataFrame) -> dt.datetime | None:
        """Mails sent before this time have all their rows in; None until both feeds have rows."""
        arrived = {r.feed: r.arrived_us for r in clock.collect()}  # one row per feed
        return min(arrived.values()) - wait // dt.timedelta(microseconds=1) if len(arrived) == len(kinds) else None

    def stored(session: SparkSession, first: int | None, last: int) -> DataFrame:
        """Logged rows of the days from ``first`` on that can tell about mails sent up to ``last``."""
        rows = rows_log.read(session).where(F.col("day") <= utc_date(F.timestamp_micros(F.lit(last)) + F.lit(open_within)))
        return rows if first is None else rows.where(F.col("day") >= utc_date(F.timestamp_micros(F.lit(first))))

    def sink(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        counted = on_time(rows.where(positive() & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()))
        kept = counted.select("feed", *MAIL, "event_ts", utc_date("event_ts").alias("day")).distinct()
        rows_log.write(kept, batch_id, partition_by=["day"])

        arrived = rows.select("feed", F.unix_micros("ingested_at").alias("arrived_us"))
        earlier = None
        if clock_log.exists(session):
            before = clock_log.read(session).where(F.col("batch") == batch_id - 1).select("feed", "arrived_us")
            earlier, arrived = horizon(before), arrived.unionByName(before)
        clock_log.write(arrived.groupBy("feed").agg(F.max("arrived_us").alias("arrived_us")), batch_id)
        now = horizon(clock_log.read(session).where(F.col("batch") == batch_id))

        sent_us = F.unix_micros("event_ts")
        if now is None:
            found = unopened(kept, F.lit(False), open_within)
        else:
            passed = sent_us < now if earlier is None else (sent_us >= earlier) & (sent_us < now)
            found = unopened(stored(session, earlier, now).where(F.col("batch") <= batch_id), passed, open_within)
        alert_log.write(found, batch_id)

    run_to_end(tag_feeds(kinds, *MAIL, "event_status", "event_ts", "ingested_at"), os.path.join(state_dir, "checkpoint"), sink, "append")
    alerts = alert_log.read(spark).select(*MAIL, "sent_at")
    last_batch = clock_log.read(spark).agg(F.max("batch")).first()[0]
    now = horizon(clock_log.read(spark).where(F.col("batch") == last_batch))
    if now is None:
        return alerts
    # mails exactly at the horizon are logged when it moves on, as rows of the same instant may follow
    return alerts.unionByName(unopened(stored(spark, now, now), F.unix_micros("event_ts") == now, open_within))
