"""Engagement broken down by product, contact attribute, time zone and latency.

When an attribute comes from the contact export, events are first collapsed
to one row per user_id (or per user_id and bucket) with their counts, and
only then joined to the distinct (user_id, attribute) pairs. The join then
moves one row per active contact instead of one per event, and a seed inbox
that received thousands of mails costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import has_status, local_hour, percent, positive
from mailpulse.sources.tables import tag_feeds


def _contact_attribute(users: DataFrame, attribute: str) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).select("user_id", attribute).distinct()


def product_open_click_rates(opens: DataFrame, clicks: DataFrame) -> DataFrame:
    """Open and click percents per marketing_product as carried on the events."""
    tagged = tag_feeds({"open": opens, "click": clicks}, "marketing_product", "event_status")
    is_open, is_click = F.col("feed") == F.lit("open"), F.col("feed") == F.lit("click")
    counts = tagged.groupBy("marketing_product").agg(
        F.count(F.when(is_open & has_status(), F.lit(1))).alias("open_rows"),
        F.count(F.when(is_open & positive(), F.lit(1))).alias("opens"),
        F.count(F.when(is_click & has_status(), F.lit(1))).alias("click_rows"),
        F.count(F.when(is_click & positive(), F.lit(1))).alias("clicks"),
    )
    return counts.select(
        "marketing_product",
        "open_rows",
        "opens",
        percent("opens", "open_rows").alias("open_percent"),
        "click_rows",
        "clicks",
        percent("clicks", "click_rows").alias("click_percent"),
    )


def state_open_rate(opens: DataFrame, users: DataFrame) -> DataFrame:
    """Open percent per stored user_state over all campaigns."""
    per_user = (
        opens.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.when(has_status(), F.lit(1))).alias("_rows"),
            F.count(F.when(positive(), F.lit(1))).alias("_opens"),
        )
    )
    joined = per_user.join(_contact_attribute(users, "user_state"), "user_id", "inner")
    counts = joined.groupBy("user_state").agg(
        F.sum("_rows").alias("open_rows"), F.sum("_opens").alias("opens")
    )
    return counts.select("user_state", "open_rows", "opens", percent("opens", "open_rows").alias("open_percent"))


def device_engagement_rates(opens: DataFrame, clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Open and click percents per stored user_device_type over all campaigns."""
    tagged = tag_feeds({"open": opens, "click": clicks}, "user_id", "event_status").where(F.col("user_id").isNotNull())
    is_open, is_click = F.col("feed") == F.lit("open"), F.col("feed") == F.lit("click")
    per_user = tagged.groupBy("user_id").agg(
        F.count(F.when(is_open & has_status(), F.lit(1))).alias("_open_rows"),
        F.count(F.when(is_open & positive(), F.lit(1))).alias("_opens"),
        F.count(F.when(is_click & has_status(), F.lit(1))).alias("_click_rows"),
        F.count(F.when(is_click & positive(), F.lit(1))).alias("_clicks"),
    )
    joined = per_user.join(_contact_attribute(users, "user_device_type"), "user_id", "inner")
    counts = joined.groupBy("user_device_type").agg(
        F.sum("_open_rows").alias("open_rows"),
        F.sum("_opens").alias("opens"),
        F.sum("_click_rows").alias("click_rows"),
        F.sum("_clicks").alias("clicks"),
    )
    return counts.select(
        "user_device_type",
        "open_rows",
        "opens",
        percent("opens", "open_rows").alias("open_percent"),
        "click_rows",
        "clicks",
        percent("clicks", "click_rows").alias("click_percent"),
    )


def valid_time_zone(zone: str) -> F.Column:
    """True for the name of a time zone; false for NULL, junk and mere offsets such as ``+05:00`` or ``UTC+3``.

    ``try_reflect`` asks ``java.time.ZoneId.of`` inside the JVM and yields NULL
    where it throws, so an invalid name drops its row instead of failing the
    job. EST, MST and HST are standard names that it knows only as aliases.
    """
    name = F.col(zone)
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), name).isNotNull()
    offset = name.rlike(r"^(Z$|[+-]|UTC?[+-]|GMT[+-](?!0$))")
    return F.coalesce(name.isin("EST", "MST", "HST") | (known & ~offset), F.lit(False))


def best_send_hour(opens: DataFrame, users: DataFrame) -> DataFrame:
    """Per recipient time zone, the local hour with the most opens (ties: earliest)."""
    opened = (
        opens.where(positive() & F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "event_ts")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    zones = _contact_attribute(users, "user_timezone").where(valid_time_zone("user_timezone"))
    hourly = (
        opened.join(zones, "user_id", "inner")
        .groupBy("user_timezone", local_hour("event_ts", "user_timezone").alias("hour"))
        .agg(F.sum("_n").alias("opens"))
    )
    # at most 24 rows per zone: pick the busiest hour with one aggregation
    best = hourly.groupBy("user_timezone").agg(
        F.max(F.struct(F.col("opens"), (-F.col("hour")).alias("neg_hour"))).alias("_best"),
        F.sum("opens").alias("total_opens"),
    )
    return best.select(
        "user_timezone",
        (-F.col("_best.neg_hour")).cast("int").alias("best_hour"),
        F.col("_best.opens").cast("long").alias("best_hour_opens"),
        F.col("total_opens").cast("long").alias("total_opens"),
    )


def response_time_stats(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and campaign: count, min, max, mean and exact median of response minutes.

    ``median`` keeps a map of distinct values and their counts per group, so
    its memory follows the number of distinct minute values, not the rows.
    """
    tagged = tag_feeds(feeds, "campaign_id", "user_response_time").where(
        F.col("campaign_id").isNotNull()
        & F.col("user_response_time").isNotNull()
        & (F.col("user_response_time") >= 0)
    )
    return tagged.groupBy("feed", "campaign_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("user_response_time").alias("min_minutes"),
        F.max("user_response_time").alias("max_minutes"),
        F.avg("user_response_time").alias("mean_minutes"),
        F.median("user_response_time").cast("double").alias("median_minutes"),
    )


LATENCY_BUCKETS = (
    (15, "<15m"),
    (60, "15m-1h"),
    (360, "1h-6h"),
    (1440, "6h-24h"),
)
"""Upper bounds (exclusive, in minutes) and labels; 1440 and above is '>=24h'."""


def latency_bucket(minutes: str) -> F.Column:
    expr = None
    for bound, label in LATENCY_BUCKETS:
        cond = F.col(minutes) < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(">=24h"))


def open_latency_histogram(opens: DataFrame, users: DataFrame) -> DataFrame:
    """Status-1 opens per (stored device type, latency bucket)."""
    per_user = (
        opens.where(positive() & F.col("user_id").isNotNull() & (F.col("user_response_time") >= 0))
        .groupBy("user_id", latency_bucket("user_response_time").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_user.join(_contact_attribute(users, "user_device_type"), "user_id", "inner")
    return joined.groupBy("user_device_type", "bucket").agg(F.sum("_n").alias("opens"))
