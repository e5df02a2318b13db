"""Running reports over the feeds read as streams.

Each report keeps its progress in a
checkpoint folder and its emitted rows in a ``BatchLog`` next to it, both
under a state folder the caller chooses. Stopping and starting again resumes
from the last committed micro-batch; a replayed micro-batch overwrites its
own log entry, so no row is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.operators import metrics
from mailpulse.sources.schemas import EVENT_COLUMNS
from mailpulse.sources.tables import tag_feeds
from mailpulse.streaming.feeds import BatchLog, latest, on_time, run_to_end


def streaming_scorecard(spark: SparkSession, campaigns: DataFrame, feeds: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Keep per-campaign feed tallies current as the feeds stream in; return the scorecard.

    The tallies are the same ones the batch scorecard aggregates (sums and
    counts, which merge exactly across micro-batches), kept in streaming
    state with one entry per campaign key. The catalogue is joined when the
    scorecard is read, so catalogue changes show up without reprocessing.
    """
    log = BatchLog(os.path.join(state_dir, "tallies"), lambda rows: latest(rows, metrics.KEY_COLUMNS))
    run_to_end(metrics.feed_tallies(feeds), os.path.join(state_dir, "checkpoint"), log.write)
    log.compact(spark)
    return metrics.scorecard_from_tallies(campaigns, latest(log.read(spark), metrics.KEY_COLUMNS))


def sum_hours(value: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up logged hourly counts."""
    return lambda log: log.groupBy("campaign_id", "window_start").agg(F.sum(value).alias(value))


def hourly_counts(rows: DataFrame, value: str) -> DataFrame:
    """Status-1, on-time rows per campaign_id and UTC hour of event_ts."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)
    counted = on_time(rows.where(positive()))
    return counted.groupBy("campaign_id", hour.alias("window_start")).agg(F.count(F.lit(1)).alias(value))


def streaming_hourly_opens(spark: SparkSession, opens: DataFrame, state_dir: str) -> DataFrame:
    """Hourly opens per campaign from the open feed stream; rows over a day late never count."""
    log = BatchLog(os.path.join(state_dir, "hourly"), sum_hours("opens"))
    run_to_end(opens, os.path.join(state_dir, "checkpoint"), lambda rows, n: log.write(hourly_counts(rows, "opens"), n), "append")
    log.compact(spark)
    counts = log.combine(log.read(spark))
    return counts.select("campaign_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "opens")


def streaming_unsubscribe_spikes(
    spark: SparkSession, unsubscribes: DataFrame, state_dir: str, threshold: int = 5
) -> DataFrame:
    """Campaign hours reaching ``threshold`` on-time unsubscribes, each alerted once.

    Every micro-batch logs its hourly counts, and appends to the alert log the
    hours whose running sum reaches the threshold for the first time.
    """
    counts_log = BatchLog(os.path.join(state_dir, "hourly"), sum_hours("unsubscribes"))
    alerts_log = BatchLog(os.path.join(state_dir, "alerts"))
    hour = ["campaign_id", "window_start"]

    def sink(rows: DataFrame, batch_id: int) -> None:
        counts_log.write(hourly_counts(rows.where(F.col("campaign_id").isNotNull()), "unsubscribes"), batch_id)
        counts = counts_log.read(rows.sparkSession).where(F.col("batch") <= batch_id)
        touched = counts.where(F.col("batch") == batch_id).select(*hour)
        sums = counts.join(touched, hour, "left_semi").groupBy(*hour).agg(F.sum("unsubscribes").alias("_n"))
        hot = sums.where(F.col("_n") >= threshold).select(*hour)
        if alerts_log.exists(rows.sparkSession):
            earlier = alerts_log.read(rows.sparkSession).where(F.col("batch") < batch_id).select(*hour)
            hot = hot.join(earlier, hour, "left_anti")
        alerts_log.write(hot, batch_id)

    run_to_end(unsubscribes, os.path.join(state_dir, "checkpoint"), sink, "append")
    counts_log.compact(spark)
    alerts = alerts_log.read(spark).select(*hour)
    return counts_log.read(spark).join(alerts, hour, "left_semi").groupBy(*hour).agg(F.sum("unsubscribes").alias("unsubscribes"))


def streaming_feed_dedup(spark: SparkSession, feeds: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Drop re-delivered copies from the feed streams; each distinct row is emitted once.

    A copy equals its original in every column, ``ingested_at`` included. So a
    micro-batch is compared only with stored rows of its own arrival times,
    which Parquet finds without reading the others.
    """
    log = BatchLog(os.path.join(state_dir, "rows"))
    columns = ["feed", *EVENT_COLUMNS]

    def sink(rows: DataFrame, batch_id: int) -> None:
        new = rows.distinct()
        if log.exists(rows.sparkSession):
            first, last = rows.agg(F.min("ingested_at"), F.max("ingested_at")).first()
            stored = log.read(rows.sparkSession).where((F.col("batch") < batch_id) & F.col("ingested_at").between(first, last))
            new, stored = new.alias("new"), stored.alias("stored")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in columns]
            new = new.join(stored, same, "left_anti")
        log.write(new, batch_id)

    run_to_end(tag_feeds(feeds, *EVENT_COLUMNS), os.path.join(state_dir, "checkpoint"), sink, "append")
    return log.read(spark).select(*columns)
