"""How long contacts stay with a marketing team before they unsubscribe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import MICROS_PER_DAY, normalized_team, positive
from mailpulse.sources.tables import tag_feeds


def memberships(sent: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """(team, user_id, joined, left): first successful send of each team to each contact, and when the contact left it.

    A contact leaves with its first unsubscribe from that team at or after the
    first send; ``left`` is NULL for those still there.
    """
    rows = tag_feeds(
        {"sent": sent, "unsubscribe": unsubscribes}, normalized_team().alias("team"), "user_id", "event_ts", "event_status"
    ).where(positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    is_send = F.col("feed") == "sent"
    so_far = Window.partitionBy("team", "user_id").orderBy("event_ts", "feed").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_joined", F.min(F.when(is_send, F.col("event_ts"))).over(so_far))
    return joined.where("_joined IS NOT NULL").groupBy("team", "user_id").agg(
        F.min("_joined").alias("joined"), F.min(F.when(~is_send, F.col("event_ts"))).alias("left")
    )


def team_unsubscribe_survival(sent: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Survival curve of each team's contacts, by whole days since they joined.

    Contacts that have not left are followed up to the last event of both feeds,
    and count as at risk until then. One row per team and day on which somebody
    left: at_risk, leavers, and staying_share, the estimated share of contacts
    still there after that day.
    """
    used = positive() & F.col("user_id").isNotNull()
    end = tag_feeds({"sent": sent.where(used), "unsubscribe": unsubscribes.where(used)}, "event_ts").select(F.max("event_ts")).scalar()
    stayed = F.unix_micros(F.coalesce("left", end)) - F.unix_micros("joined")
    days = memberships(sent, unsubscribes).groupBy("team", F.floor(stayed / MICROS_PER_DAY).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("_contacts"), F.count("left").alias("leavers")
    )
    longest_first = Window.partitionBy("team").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    by_day = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    exposed = days.withColumn("at_risk", F.sum("_contacts").over(longest_first)).where("leavers > 0")
    staying = F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_day)
    return exposed.select("team", "day", "at_risk", "leavers", staying.alias("staying_share"))
