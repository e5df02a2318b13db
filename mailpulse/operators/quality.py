"""Data-quality profiles of the raw exports and feeds.

The catalogue and contact export repeat rows and keys, and the feeds carry
repeated deliveries, odd statuses, mislabelled kinds, late rows and keys that
match nothing. Each profile here counts one of those problems so that it can
be watched over time. Feed profiles reduce rows with partial aggregation
before any join, so the wide feed rows are shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import (
    ISO_DATE_PATTERN,
    SLASH_DATE_PATTERN,
    campaign_result_key,
    normalized_email,
    parse_text_date,
    strip_white_space,
    utc_date,
)
from mailpulse.sources.schemas import CAMPAIGN_COLUMNS, EVENT_COLUMNS, FEED_KINDS, USER_COLUMNS
from mailpulse.sources.tables import tag_feeds

# A well-formed team is REGION_PLACE_UNIT: three runs of ASCII capitals joined by single underscores.
TEAM_PATTERN = r"^[A-Z]+_[A-Z]+_[A-Z]+\z"


def _all_feeds(spark, rows: DataFrame, value_cols: dict[str, F.Column]) -> DataFrame:
    """Left-join per-feed results onto all four feed names, so every feed has a row."""
    kinds = spark.createDataFrame([(k,) for k in FEED_KINDS], "feed string")
    joined = kinds.join(rows, "feed", "left")
    return joined.select("feed", *[c.alias(name) for name, c in value_cols.items()])


def duplicate_campaign_keys(campaigns: DataFrame) -> DataFrame:
    """Campaign ids stored in more than one row, with names and identical repeats."""
    distinct_rows = campaigns.groupBy(*CAMPAIGN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("campaign_id").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("course_campaign_name").alias("distinct_names"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_id.where(F.col("rows") > 1).select(
        "campaign_id",
        "rows",
        "distinct_names",
        (F.col("rows") - F.col("_distinct_rows")).alias("identical_repeats"),
    )


def malformed_team_names(campaigns: DataFrame) -> DataFrame:
    """Stored team values (NULL included) not of the form REGION_PLACE_UNIT."""
    counts = campaigns.groupBy("digital_marketing_team").agg(F.count(F.lit(1)).alias("campaign_rows"))
    well_formed = F.coalesce(F.col("digital_marketing_team").rlike(TEAM_PATTERN), F.lit(False))
    return counts.where(~well_formed)


def shared_name_users(users: DataFrame) -> DataFrame:
    """Exact user names held by at least two contact ids."""
    return (
        users.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count_distinct("user_id").alias("users"))
        .where(F.col("users") >= 2)
    )


def shared_email_users(users: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased, non-empty) held by at least two contact ids."""
    return (
        users.select(normalized_email().alias("email"), "user_id")
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct("user_id").alias("users"))
        .where(F.col("users") >= 2)
    )


def user_attribute_conflicts(users: DataFrame) -> DataFrame:
    """Contact ids exported in at least two differing versions."""
    versions = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def date_format(value: str) -> F.Column:
    """'iso', 'slash', 'empty', 'null' or 'other' for a text date."""
    v = F.col(value)
    iso = v.rlike(ISO_DATE_PATTERN) & parse_text_date(v).isNotNull()
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(iso, F.lit("iso"))
        .when(v.rlike(SLASH_DATE_PATTERN), F.lit("slash"))
        .when(strip_white_space(v) == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("other"))
    )


def date_format_quality(campaigns: DataFrame, feeds: dict[str, DataFrame], feed_tables: dict[str, str]) -> DataFrame:
    """Text date values per source column and format.

    Values are counted per distinct text first, so the format rules run once
    per distinct date string rather than once per event.
    """
    sources = [
        campaigns.select(F.lit("campaign_details.course_campaign_start_date").alias("source"), F.col("course_campaign_start_date").alias("value")),
        campaigns.select(F.lit("campaign_details.course_campaign_end_date").alias("source"), F.col("course_campaign_end_date").alias("value")),
    ] + [
        df.select(F.lit(f"{feed_tables[kind]}.campaign_date").alias("source"), F.col("campaign_date").alias("value"))
        for kind, df in feeds.items()
    ]
    values = sources[0]
    for s in sources[1:]:
        values = values.unionByName(s)
    per_value = values.groupBy("source", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("source", date_format("value").alias("format")).agg(F.sum("_n").alias("rows"))


def campaign_window_violations(campaigns: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Events dated before their campaign's start or after its end, per feed and key.

    Keys whose catalogue rows disagree on the parsed dates, or lack a usable
    start or end, are skipped. Events are reduced to counts per UTC day before
    the catalogue is joined.
    """
    windows = (
        campaigns.where(F.col("campaign_id").isNotNull() & F.col("course_campaign_name").isNotNull())
        .select(
            "campaign_id",
            "course_campaign_name",
            parse_text_date("course_campaign_start_date").alias("_start"),
            parse_text_date("course_campaign_end_date").alias("_end"),
        )
        .groupBy("campaign_id", "course_campaign_name")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("_start").alias("_starts"),
            F.count("_end").alias("_ends"),
            F.min("_start").alias("_start"),
            F.max("_start").alias("_start_hi"),
            F.min("_end").alias("_end"),
            F.max("_end").alias("_end_hi"),
        )
        .where(
            (F.col("_starts") == F.col("_rows"))
            & (F.col("_ends") == F.col("_rows"))
            & (F.col("_start") == F.col("_start_hi"))
            & (F.col("_end") == F.col("_end_hi"))
        )
        .select("campaign_id", "course_campaign_name", "_start", "_end")
    )
    daily = (
        tag_feeds(feeds, "campaign_id", "course_campaign_name", "event_ts")
        .where(F.col("event_ts").isNotNull())
        .groupBy("feed", "campaign_id", "course_campaign_name", utc_date("event_ts").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = daily.join(windows, ["campaign_id", "course_campaign_name"], "inner")
    counts = joined.groupBy("feed", campaign_result_key().alias("campaign_result_key")).agg(
        F.sum(F.when(F.col("_day") < F.col("_start"), F.col("_n")).otherwise(F.lit(0))).alias("before_start"),
        F.sum(F.when(F.col("_day") > F.col("_end"), F.col("_n")).otherwise(F.lit(0))).alias("after_end"),
    )
    return counts.where((F.col("before_start") > 0) | (F.col("after_end") > 0))


def campaigns_missing_feed(campaigns: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Catalogue keys missing from at least one feed, with per-feed presence flags."""
    keys = campaigns.select(campaign_result_key().alias("campaign_result_key")).where(
        F.col("campaign_result_key").isNotNull()
    ).distinct()
    present = (
        tag_feeds(feeds, "campaign_id", "course_campaign_name")
        .select("feed", campaign_result_key().alias("campaign_result_key"))
        .where(F.col("campaign_result_key").isNotNull())
        .distinct()
        .groupBy("campaign_result_key")
        .agg(*[F.max(F.col("feed") == F.lit(k)).alias(f"in_{k}") for k in FEED_KINDS])
    )
    joined = keys.join(present, "campaign_result_key", "left")
    flags = [F.coalesce(F.col(f"in_{k}"), F.lit(False)).alias(f"in_{k}") for k in FEED_KINDS]
    out = joined.select("campaign_result_key", *flags)
    all_present = F.col("in_sent") & F.col("in_open") & F.col("in_click") & F.col("in_unsubscribe")
    return out.where(~all_present)


def orphan_campaign_events(campaigns: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Event rows whose (campaign_id, name) matches no catalogue row, per feed and pair."""
    pairs = (
        tag_feeds(feeds, "campaign_id", "course_campaign_name")
        .groupBy("feed", "campaign_id", "course_campaign_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    catalogue = campaigns.select("campaign_id", "course_campaign_name").distinct()
    return pairs.join(catalogue, ["campaign_id", "course_campaign_name"], "left_anti").select(
        "feed", "campaign_id", "course_campaign_name", "rows"
    )


def unknown_user_events(feeds: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Per feed: rows naming a contact missing from the export, and rows with no contact."""
    spark = users.sparkSession
    per_user = tag_feeds(feeds, "user_id").groupBy("feed", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_known", F.lit(True))
    joined = per_user.join(known, "user_id", "left")
    unknown = F.col("user_id").isNotNull() & F.col("_known").isNull()
    counts = joined.groupBy("feed").agg(
        F.sum(F.when(unknown, F.col("_n")).otherwise(F.lit(0))).alias("_unknown_rows"),
        F.count(F.when(unknown, F.lit(1))).alias("_unknown_users"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("_null_rows"),
    )
    return _all_feeds(
        spark,
        counts,
        {
            "unknown_user_rows": F.coalesce(F.col("_unknown_rows"), F.lit(0)).cast("long"),
            "unknown_users": F.coalesce(F.col("_unknown_users"), F.lit(0)).cast("long"),
            "null_user_rows": F.coalesce(F.col("_null_rows"), F.lit(0)).cast("long"),
        },
    )


def duplicate_event_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct rows (all twelve columns) and exact repeats."""
    spark = next(iter(feeds.values())).sparkSession
    copies = tag_feeds(feeds, *EVENT_COLUMNS).groupBy("feed", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    counts = copies.groupBy("feed").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("_distinct"), F.lit(0)).cast("long")
    return _all_feeds(spark, counts, {"rows": rows, "distinct_rows": distinct, "repeated_rows": rows - distinct})


def event_status_anomalies(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and status where the status is NULL or not 0 or 1."""
    tagged = tag_feeds(feeds, "event_status")
    odd = F.col("event_status").isNull() | ~F.col("event_status").isin(0, 1)
    return tagged.where(odd).groupBy("feed", "event_status").agg(F.count(F.lit(1)).alias("rows"))


def event_type_mismatch(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and stored label whose event_type disagrees with the feed."""
    tagged = tag_feeds(feeds, "event_type")
    label = F.lower(strip_white_space("event_type"))
    mismatch = F.col("event_type").isNull() | (label != F.col("feed"))
    return tagged.where(mismatch).groupBy("feed", "event_type").agg(F.count(F.lit(1)).alias("rows"))


LATE_AFTER_MICROS = 24 * 3_600_000_000


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows over a day late, the worst delay in seconds, rows without event_ts."""
    spark = next(iter(feeds.values())).sparkSession
    tagged = tag_feeds(feeds, "event_ts", "ingested_at")
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    has_ts = F.col("event_ts").isNotNull()
    counts = tagged.groupBy("feed").agg(
        F.count(F.when(has_ts & (delay > F.lit(LATE_AFTER_MICROS)), F.lit(1))).alias("_late"),
        F.max(F.when(has_ts, F.floor(delay / F.lit(1_000_000)))).alias("_max_delay"),
        F.count(F.when(~has_ts, F.lit(1))).alias("_no_ts"),
    )
    return _all_feeds(
        spark,
        counts,
        {
            "late_rows": F.coalesce(F.col("_late"), F.lit(0)).cast("long"),
            "max_delay_seconds": F.col("_max_delay").cast("long"),
            "rows_without_event_ts": F.coalesce(F.col("_no_ts"), F.lit(0)).cast("long"),
        },
    )


def validation_reason() -> F.Column:
    """The first problem of an event row, or 'ok'."""
    return (
        F.when(F.col("campaign_id").isNull() | F.col("course_campaign_name").isNull(), F.lit("missing_campaign"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("event_status").isNull() | ~F.col("event_status").isin(0, 1), F.lit("bad_status"))
        .otherwise(F.lit("ok"))
    )


def classify_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """All feed rows tagged with their feed and validation reason."""
    return tag_feeds(feeds, *EVENT_COLUMNS).withColumn("reason", validation_reason())


def deduplicated_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """The four feeds tagged by kind with exact repeated rows removed (per feed)."""
    return tag_feeds(feeds, *EVENT_COLUMNS).distinct()


def feed_freshness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: latest event and arrival times, and rows that arrived in the feed's last day.

    The last day is the 24 hours up to the feed's latest ``ingested_at``; a
    feed whose recent volume drops or whose latest arrival falls behind the
    others is late in exporting.
    """
    spark = next(iter(feeds.values())).sparkSession
    tagged = tag_feeds(feeds, "event_ts", "ingested_at")
    latest = tagged.groupBy("feed").agg(
        F.max("event_ts").alias("_latest_event"),
        F.max("ingested_at").alias("_latest_arrival"),
        F.count(F.lit(1)).alias("_rows"),
    )
    recent = (
        tagged.join(F.broadcast(latest.select("feed", "_latest_arrival")), "feed", "inner")  # one row per feed
        .where(F.unix_micros("ingested_at") > F.unix_micros("_latest_arrival") - F.lit(LATE_AFTER_MICROS))
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("_recent"))
    )
    return _all_feeds(
        spark,
        latest.join(recent, "feed", "left"),
        {
            "latest_event_ts": F.col("_latest_event"),
            "latest_ingested_at": F.col("_latest_arrival"),
            "rows": F.coalesce(F.col("_rows"), F.lit(0)).cast("long"),
            "rows_last_day": F.coalesce(F.col("_recent"), F.lit(0)).cast("long"),
        },
    )
