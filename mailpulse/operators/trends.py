"""Feed volumes and engagement over calendar time (all dates in UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import month_start, normalized_team, percent, positive, ratio, utc_date
from mailpulse.sources.tables import tag_feeds


def daily_feed_volume(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows and status-1 rows per feed and UTC date of event_ts (NULL a date of its own)."""
    tagged = tag_feeds(feeds, "event_ts", "event_status")
    return tagged.groupBy("feed", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(positive(), F.lit(1))).alias("positive_rows"),
    )


def monthly_team_trend(sent: DataFrame, opens: DataFrame) -> DataFrame:
    """Per normalized team and UTC month: successful sends, opens and opens per send."""
    tagged = tag_feeds({"sent": sent, "open": opens}, "digital_marketing_team", "event_ts", "event_status").where(
        F.col("event_ts").isNotNull()
    )
    counts = tagged.groupBy(
        normalized_team().alias("team"), month_start(utc_date("event_ts")).alias("month")
    ).agg(
        F.count(F.when((F.col("feed") == F.lit("sent")) & positive(), F.lit(1))).alias("sends"),
        F.count(F.when((F.col("feed") == F.lit("open")) & positive(), F.lit(1))).alias("opens"),
    )
    return counts.withColumn("opens_per_send", ratio("opens", "sends"))


def rolling_7day_open_rate(opens: DataFrame, days: int = 7) -> DataFrame:
    """Per normalized team and UTC day with opens rows: the trailing ``days``-day open percent.

    Rows are first reduced to one per (team, day); the range window then runs
    over at most one row per calendar day of each team, however many events
    a team has.
    """
    daily = (
        opens.where(F.col("event_ts").isNotNull())
        .groupBy(normalized_team().alias("team"), utc_date("event_ts").alias("day"))
        .agg(
            F.count("event_status").alias("_rows"),
            F.count(F.when(positive(), F.lit(1))).alias("_opens"),
        )
    )
    w = Window.partitionBy("team").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "team",
        "day",
        F.sum("_rows").over(w).alias("open_rows_7d"),
        F.sum("_opens").over(w).alias("opens_7d"),
    )
    return rolled.withColumn("open_percent_7d", percent("opens_7d", "open_rows_7d"))


def cohort_engagement_retention(sent: DataFrame, opens: DataFrame) -> DataFrame:
    """Per cohort month of first successful send, active openers by months since."""
    cohorts = (
        sent.where(positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("_first"))
        .select("user_id", month_start(utc_date("_first")).alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        opens.where(positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", month_start(utc_date("event_ts")).alias("_month"))
        .distinct()
    )
    offset = (
        (F.year("_month") - F.year("cohort_month")) * 12 + (F.month("_month") - F.month("cohort_month"))
    ).cast("int")
    per_month = (
        active.join(cohorts, "user_id", "inner")
        .where(F.col("_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return per_month.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "cohort_users", "active_users"
    )
