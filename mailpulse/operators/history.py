"""How the catalogue, the team keys and the scorecard changed over time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import extract_place, utc_date
from mailpulse.operators.joins import broadcast_if
from mailpulse.operators.metrics import KEY_COLUMNS, feed_tallies, scorecard_from_tallies
from mailpulse.operators.numbering import number_rows
from mailpulse.sources.schemas import CAMPAIGN_COLUMNS, FEED_KINDS, SCORECARD_COLUMNS
from mailpulse.sources.storage import is_file, listing


def catalogue_history(exports: DataFrame) -> DataFrame:
    """Every version of each catalogue row with the time it was valid.

    ``exports`` holds full exports of the catalogue, told apart by
    ``exported_at``. A version found in consecutive exports is one row, valid
    from the first of them until the next export after the last, or NULL if it
    is in the latest one. A version that goes missing and comes back has two
    rows. Repeats within an export count once.
    """
    in_time = Window.orderBy("exported_at")  # over one row per export, not over the catalogue
    numbered = exports.select("exported_at").distinct().select(
        "exported_at", F.row_number().over(in_time).alias("_n"), F.lead("exported_at").over(in_time).alias("_next")
    )
    held = exports.select("exported_at", *CAMPAIGN_COLUMNS).distinct()
    held = held.join(broadcast_if(numbered, numbered.count()), "exported_at")
    position = F.row_number().over(Window.partitionBy(*CAMPAIGN_COLUMNS).orderBy("_n"))
    return held.withColumn("_run", F.col("_n") - position).groupBy(*CAMPAIGN_COLUMNS, "_run").agg(
        F.min("exported_at").alias("valid_from"), F.max(F.struct("_n", "_next"))["_next"].alias("valid_to")
    ).drop("_run")


TEAM_KEYS = "marketing_key int, team_value string, first_seen timestamp, last_seen timestamp"


def extend_team_keys(known: DataFrame, exports: DataFrame) -> DataFrame:
    """``known`` team keys (see ``TEAM_KEYS``) with the new teams of ``exports`` numbered onward.

    New teams are numbered by the export that first holds them, then in
    code-point order with NULL first. So several exports at once give the same
    keys as one after the other, and a repeated one changes none.
    """
    seen = exports.groupBy(F.col("digital_marketing_team").alias("_team")).agg(
        F.min("exported_at").alias("_first"), F.max("exported_at").alias("_last")
    )
    same = F.col("team_value").eqNullSafe(F.col("_team"))
    kept = known.join(seen, same, "left").select(
        "marketing_key", "team_value",
        F.least("first_seen", "_first").alias("first_seen"), F.greatest("last_seen", "_last").alias("last_seen"),
    )
    highest = known.agg(F.max("marketing_key")).first()[0] or 0
    new = seen.join(known, same, "left_anti").select(
        F.col("_team").alias("team_value"), F.col("_first").alias("first_seen"), F.col("_last").alias("last_seen")
    )
    order = [F.col("first_seen").asc_nulls_first(), F.col("team_value").asc_nulls_first()]
    numbered = number_rows(new, order, "marketing_key").withColumn("marketing_key", F.col("marketing_key") + highest)
    return kept.unionByName(numbered)


def update_team_dimension(spark: SparkSession, exports: DataFrame, store: str) -> DataFrame:
    """Bring the team keys stored under ``store`` up to date with ``exports``; return the team dimension.

    Each run writes a new version of the table. A version counts once Spark has
    marked it complete, so a run that stopped half-way changes no key.
    """
    def folder(version: int) -> str:
        return os.path.join(store, f"version={version}")

    found = [int(name.split("=")[1]) for name in listing(spark, store) if name.startswith("version=")]
    last = max((v for v in found if is_file(spark, os.path.join(folder(v), "_SUCCESS"))), default=0)
    known = spark.read.schema(TEAM_KEYS).parquet(folder(last)) if last else spark.createDataFrame([], TEAM_KEYS)
    extend_team_keys(known, exports).write.mode("overwrite").parquet(folder(last + 1))
    return spark.read.schema(TEAM_KEYS).parquet(folder(last + 1)).select(
        "marketing_key",
        "team_value",
        F.upper("team_value").alias("digital_marketing_team"),
        F.upper(extract_place("team_value")).alias("marketing_place"),
        "first_seen",
        "last_seen",
    )


def scorecard_history(campaigns: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """The scorecard rows of each arrival day whose campaign got new feed rows that day.

    A day's scorecard counts all rows that arrived by the end of it (UTC).
    Tallies are made per campaign and day in one pass over the feeds; running
    sums over a campaign's days then give every day's state.
    """
    daily = feed_tallies(feeds, utc_date("ingested_at").alias("as_of_date"))
    by_day = Window.partitionBy(*KEY_COLUMNS).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = [f"{kind}_{part}" for kind in FEED_KINDS for part in ("total", "n", "rows")]
    running = daily.select(*KEY_COLUMNS, "as_of_date", *[F.sum(c).over(by_day).alias(c) for c in sums])
    return scorecard_from_tallies(campaigns, running, "as_of_date").select("as_of_date", *SCORECARD_COLUMNS)
