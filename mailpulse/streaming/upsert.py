"""Merge each day's newly arrived feed rows into a stored per-campaign tally.

Feed rows arrive in daily batches (UTC date of ``ingested_at``). The store
keeps one row per (kind, campaign_id, course_campaign_name) with the row
count, status sum and non-NULL status count; these are sums, so merging a
batch is an exact union-and-add and the result never depends on how the days
were grouped into runs.

The last arrival day of a feed may still be filling when a merge runs. So its
tallies are kept apart, and the next merge reads that feed again from the start
of that day, and only from there: rows lie in arrival order, so Parquet skips
the days before. Rows without an arrival time can't be told apart as old and
new, so they are handled like those of the last day.

Layout under the store folder, one numbered version per merge:

* ``closed/version=<n>``: the tally of all days before each feed's last one;
* ``open/version=<n>``: the tallies of those last days and of rows without a day;
* ``applied/version=<n>``: each feed's last day.

A merge writes its ``applied`` record last, and a version counts only once
that record exists. A run stopped before leaves nothing that a later run would
trust.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.functions.expressions import utc_date
from mailpulse.sources.storage import is_file, listing
from mailpulse.sources.tables import tag_feeds

TALLY_KEYS = ["kind", "campaign_id", "course_campaign_name"]
TALLY_SCHEMA = "kind string, campaign_id bigint, course_campaign_name string, rows bigint, status_sum bigint, status_count bigint"


def day_tallies(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per arrival day and key: rows, status sum and non-NULL status count."""
    tagged = tag_feeds(feeds, "campaign_id", "course_campaign_name", "event_status", "ingested_at", tag="kind")
    return tagged.groupBy(utc_date("ingested_at").alias("day"), *TALLY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("event_status").alias("status_sum"),
        F.count("event_status").alias("status_count"),
    )


def merge_tallies(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's tallies to the stored ones; keys new to the store are inserted.

    Grouping treats NULL ids and names as values, so they merge like any key.
    """
    both = current.select(*TALLY_KEYS, "rows", "status_sum", "status_count").unionByName(
        batch.select(*TALLY_KEYS, "rows", "status_sum", "status_count")
    )
    return both.groupBy(*TALLY_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("status_sum").alias("status_sum"),
        F.sum("status_count").alias("status_count"),
    )


class TallyStore:
    """A versioned per-campaign tally table in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folder(self, name: str, version: int) -> str:
        return os.path.join(self.path, name, f"version={version}")

    def version(self) -> int:
        """The latest committed version, 0 for an empty store."""
        names = [n for n in listing(self.spark, os.path.join(self.path, "applied")) if n.startswith("version=")]
        done = [int(n.split("=")[1]) for n in names if is_file(self.spark, os.path.join(self.path, "applied", n, "_SUCCESS"))]
        return max(done, default=0)

    def _part(self, name: str) -> DataFrame:
        v = self.version()
        return self.spark.read.schema(TALLY_SCHEMA).parquet(self._folder(name, v)) if v else self.spark.createDataFrame([], TALLY_SCHEMA)

    def last_days(self) -> dict[str, dt.date]:
        """The last arrival day merged so far of each feed."""
        v = self.version()
        return {r.kind: r.day for r in self.spark.read.parquet(self._folder("applied", v)).collect()} if v else {}

    def table(self) -> DataFrame:
        """The committed table (empty before the first merge)."""
        return merge_tallies(self._part("closed"), self._part("open"))

    def apply(self, feeds: dict[str, DataFrame], through_day: dt.date | None = None) -> None:
        """Merge the rows that arrived since the last merge, up to the end of ``through_day``, as a new version.

        Rows without an arrival time take part in every merge.
        """
        since, recent = self.last_days(), {}
        for kind, rows in feeds.items():
            undated = F.col("ingested_at").isNull()
            if kind in since:
                rows = rows.where(undated | (F.col("ingested_at") >= _start_of(since[kind])))
            if through_day is not None:
                rows = rows.where(undated | (F.col("ingested_at") < _start_of(through_day + dt.timedelta(days=1))))
            recent[kind] = rows
        version = self.version() + 1
        days = self._folder("days", version)
        day_tallies(recent).write.mode("overwrite").parquet(days)
        tallies = self.spark.read.parquet(days)
        found = {r.kind: r.day for r in tallies.groupBy("kind").agg(F.max("day").alias("day")).collect()}
        # a cut-off before a feed's last day leaves its open tallies as they are
        found = {kind: day for kind, day in found.items() if day or kind not in since}
        if not found:
            return
        tallies = tallies.where(F.col("kind").isin(*found))
        last = F.create_map(*[x for kind, day in found.items() for x in (F.lit(kind), F.lit(day).cast("date"))])[F.col("kind")]
        untouched = self._part("open").where(~F.col("kind").isin(*found))
        merge_tallies(self._part("closed"), tallies.where(F.col("day") < last)).write.mode("overwrite").parquet(self._folder("closed", version))
        merge_tallies(untouched, tallies.where(F.col("day").isNull() | (F.col("day") == last))).write.mode("overwrite").parquet(self._folder("open", version))
        days_done = since | {kind: day for kind, day in found.items() if day}
        record = self.spark.createDataFrame(list(days_done.items()), "kind string, day date")
        record.coalesce(1).write.mode("overwrite").parquet(self._folder("applied", version))


def _start_of(day: dt.date) -> Column:
    """Midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))


def incremental_scorecard_upsert(
    spark: SparkSession, feeds: dict[str, DataFrame], store_path: str, through_days=()
) -> DataFrame:
    """Bring the stored tally up to date, one merge per cut-off day given, then all the rest."""
    store = TallyStore(spark, store_path)
    for day in [*through_days, None]:
        store.apply(feeds, day)
    return store.table().select(*TALLY_KEYS, "rows", "status_sum", "status_count")
