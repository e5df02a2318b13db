"""Feeds read as file streams, and an exactly-once sink for running results.

A feed table is either a folder of Parquet files that grows as the mailing
tool exports more, or a single Parquet file; a single file is streamed by
watching its folder with a glob filter on its name. Files are taken in
arrival order, ``max_files_per_trigger`` at a time.

``BatchLog`` stores what each micro-batch adds under its own batch id,
overwriting that folder if the batch is replayed after a failure, so the log
holds every batch exactly once. Reports log partial results that add up, and
combine them when they are read. Now and then the log so far is combined into a
snapshot, and only newer batches are read beside it. No watermark is needed, so a feed that lags
behind the others, or an event dated ahead, never costs a row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.sources.schemas import EVENT_SCHEMA, FEED_TABLES
from mailpulse.sources.storage import exists, is_file, listing

LATE_AFTER_MICROS = 24 * 3_600_000_000


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed rows stored at ``path`` (a folder, or one Parquet file)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


DEFAULT_FILES_PER_TRIGGER = 1000


def stream_feeds(
    spark: SparkSession,
    tables_dir: str,
    kinds=tuple(FEED_TABLES),
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> dict[str, DataFrame]:
    """The named feeds of a tables folder as streams, at most ``max_files_per_trigger`` new files per micro-batch.

    Catching up on a large backlog then runs as a series of bounded
    micro-batches rather than one batch over everything.
    """
    return {
        kind: stream_table(spark, os.path.join(tables_dir, f"{FEED_TABLES[kind]}.parquet"), max_files_per_trigger)
        for kind in kinds
    }


def on_time(df: DataFrame) -> DataFrame:
    """Rows that arrived at most a day after their event time; later rows never count."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    return df.where(F.col("event_ts").isNotNull() & (delay <= F.lit(LATE_AFTER_MICROS)))


class BatchLog:
    """A folder of micro-batch outputs, one sub-folder per batch id.

    ``combine``, if given, turns logged rows into fewer that mean the same. A
    snapshot is the combined log up to some batch, kept beside the batches.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.combine = combine
        self.snapshots = f"{path}-snapshots"

    def write(self, batch: DataFrame, batch_id: int, partition_by: list[str] = ()) -> None:
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(self.path, f"batch={batch_id}"))

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        """The last batch in the newest snapshot that was written in full."""
        found = [int(name.partition("=")[2]) for name in listing(spark, self.snapshots) if name.startswith("until=")]
        return max((n for n in found if exists(spark, os.path.join(self.snapshots, f"until={n}", "_SUCCESS"))), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """All logged rows with their ``batch``; those in a snapshot have its last one."""
        log = spark.read.parquet(self.path)
        until = self._latest_snapshot(spark) if self.combine else None
        if until is None:
            return log
        snapshot = spark.read.parquet(os.path.join(self.snapshots, f"until={until}")).withColumn("batch", F.lit(until))
        return log.where(F.col("batch") > until).unionByName(snapshot)

    def compact(self, spark: SparkSession, every: int = 20) -> None:
        """Write a new snapshot if at least ``every`` batches came since the last; call it while no stream is writing."""
        batches = [int(name.partition("=")[2]) for name in listing(spark, self.path) if name.startswith("batch=")]
        last, until = max(batches, default=-1), self._latest_snapshot(spark)
        if last - (-1 if until is None else until) >= every:
            self.combine(self.read(spark)).write.mode("overwrite").parquet(os.path.join(self.snapshots, f"until={last}"))

    def exists(self, spark: SparkSession) -> bool:
        try:
            self.read(spark)
        except AnalysisException:
            return False
        return True


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The value of every key from the last batch that emitted it."""
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(stream: DataFrame, checkpoint: str, sink, output_mode: str = "update") -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
