"""Activity sessions per recipient from the open and click streams.

A session is a run of events with at most half an hour between neighbours.
Events in one half-hour slot always share a session, so every micro-batch is
logged as one stretch per recipient and slot: first and last event, how many,
and their campaigns. When the sessions are read, stretches that overlap or lie
close enough are joined. The result is the same however the events were dealt
to micro-batches, and a very busy recipient has no more stretches than there
are slots.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.sources.tables import tag_feeds
from mailpulse.streaming.feeds import BatchLog, on_time, run_to_end

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def stretches(rows: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Status-1, on-time rows with a user, summed up per recipient and slot of the gap's length."""
    counted = on_time(rows.where(positive() & F.col("user_id").isNotNull()))
    slot = F.floor(F.unix_micros("event_ts") / gap_micros)
    return counted.groupBy("user_id", slot.alias("slot")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.count(F.lit(1)).alias("events"), F.collect_set("campaign_id").alias("campaigns"),
    )


def join_slots(log: DataFrame) -> DataFrame:
    """One stretch per recipient and slot, from those that several micro-batches logged."""
    return log.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("campaigns"))).alias("campaigns"),
    )


def join_stretches(parts: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions from stretches: a new one starts where the gap to all earlier ones is too long."""
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.unix_micros("first") - F.unix_micros(reached) > gap_micros)
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    ))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("bigint").alias("campaigns"),
    ).drop("_session")


def streaming_session_engagement(spark: SparkSession, feeds: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Sessions of opens and clicks separated by more than 30 quiet minutes, per recipient."""
    log = BatchLog(os.path.join(state_dir, "stretches"), join_slots)
    events = tag_feeds(feeds, "user_id", "campaign_id", "event_status", "event_ts", "ingested_at")
    run_to_end(events, os.path.join(state_dir, "checkpoint"), lambda rows, n: log.write(stretches(rows), n), "append")
    log.compact(spark)
    return join_stretches(log.read(spark))
