"""Recipient and campaign engagement: funnels, profiles and suppression.

Distinct counts are planned as a de-duplication followed by a plain count,
so both steps use partial aggregation and a campaign or recipient that holds
a large share of the rows is collapsed on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import percent, positive, utc_date, week_start
from mailpulse.operators.joins import broadcast_if, estimated_distinct
from mailpulse.sources.schemas import FEED_KINDS
from mailpulse.sources.tables import tag_feeds


def campaign_funnel(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per campaign_id, distinct recipients with a status-1 row in each feed.

    Every non-NULL campaign_id found in any feed gets a row; stages it never
    reached count 0. ``click_to_open_percent`` is clicked over opened users.
    """
    tagged = tag_feeds(feeds, "campaign_id", "user_id", "event_status").where(F.col("campaign_id").isNotNull())
    reached = tagged.select(
        "feed",
        "campaign_id",
        F.when(positive(), F.col("user_id")).alias("user_id"),
    ).distinct()
    names = {"sent": "sent_users", "open": "opened_users", "click": "clicked_users", "unsubscribe": "unsubscribed_users"}
    counts = reached.groupBy("campaign_id").agg(
        *[F.count(F.when(F.col("feed") == F.lit(k), F.col("user_id"))).alias(names[k]) for k in FEED_KINDS]
    )
    return counts.withColumn("click_to_open_percent", percent("clicked_users", "opened_users"))


def user_engagement_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per recipient: campaigns reached, opened, clicked, unsubscribed; last open.

    Every non-NULL user_id found in any feed gets a row, known contact or not.
    """
    tagged = tag_feeds(feeds, "campaign_id", "user_id", "event_status", "event_ts").where(F.col("user_id").isNotNull())
    per_campaign = tagged.groupBy(
        "feed", "user_id", F.when(positive(), F.col("campaign_id")).alias("campaign_id")
    ).agg(F.max(F.when(positive() & (F.col("feed") == F.lit("open")), F.col("event_ts"))).alias("_last_open"))
    names = {"sent": "campaigns_sent", "open": "campaigns_opened", "click": "campaigns_clicked", "unsubscribe": "campaigns_unsubscribed"}
    return per_campaign.groupBy("user_id").agg(
        *[F.count(F.when(F.col("feed") == F.lit(k), F.col("campaign_id"))).alias(names[k]) for k in FEED_KINDS],
        F.max("_last_open").alias("last_open_at"),
    )


def dormant_recipients(sent: DataFrame, opens: DataFrame, min_campaigns: int = 5) -> DataFrame:
    """Recipients sent at least ``min_campaigns`` campaigns who never opened any mail."""
    sent_counts = (
        sent.where(positive() & F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
        .select("user_id", "campaign_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("campaigns_sent"))
        .where(F.col("campaigns_sent") >= min_campaigns)
    )
    openers = opens.where(positive() & F.col("user_id").isNotNull()).select("user_id").distinct()
    return sent_counts.join(openers, "user_id", "left_anti")


def suppression_list(unsubscribes: DataFrame) -> DataFrame:
    """Every recipient with a status-1 unsubscribe: first time and campaigns."""
    return (
        unsubscribes.where(positive() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_unsubscribed_at"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )


def sends_after_unsubscribe(sent: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Recipients still sent mail strictly after their first unsubscribe.

    A short list of unsubscribed recipients is broadcast, so the sends of a
    seed inbox are filtered where they are read and counted in part before
    they meet.
    """
    suppressed = suppression_list(unsubscribes).where(F.col("first_unsubscribed_at").isNotNull()).select(
        "user_id", "first_unsubscribed_at"
    )
    suppressed = broadcast_if(suppressed, estimated_distinct(unsubscribes.where(positive()), {"users": ["user_id"]})["users"])
    sends = sent.where(positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_id", "campaign_id", "event_ts"
    )
    after = sends.join(suppressed, "user_id", "inner").where(F.col("event_ts") > F.col("first_unsubscribed_at"))
    return after.groupBy("user_id", "first_unsubscribed_at").agg(
        F.count(F.lit(1)).alias("sends_after"),
        F.count_distinct("campaign_id").alias("campaigns_after"),
    )


def frequency_capping_report(sent: DataFrame, max_per_week: int = 3) -> DataFrame:
    """Recipients sent more than ``max_per_week`` mails in one Monday-based UTC week."""
    return (
        sent.where(positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id", week_start(utc_date("event_ts")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("sends"))
        .where(F.col("sends") > max_per_week)
    )
