"""The next mailing list: who can be mailed, and who is left out and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import MICROS_PER_DAY, normalized_email, positive

DELIVERABLE = r"^[^@\s]+@[^@\s]+\z"


def mailing_list(
    users: DataFrame, sent: DataFrame, unsubscribes: DataFrame, as_of: dt.datetime | None = None, max_per_week: int = 3
) -> DataFrame:
    """One row per deliverable address: smallest user_id, mails of the last seven days, and a decision.

    An address is compared in lower case without outer white space. All contact
    ids that ever held it count together, since one person reads it. The
    decision is ``unsubscribed`` if any of them ever unsubscribed, else
    ``capped`` above ``max_per_week`` mails, else ``mail``. ``as_of`` defaults
    to the latest time in the sent feed. Feeds are counted per contact before
    they meet addresses, so a seed inbox costs one row.
    """
    if as_of is None:
        now = F.lit(sent.agg(F.unix_micros(F.max("event_ts"))).first()[0]).cast("bigint")
    else:
        now = F.lit(int(as_of.timestamp()) * 1_000_000 + as_of.microsecond)
    recent = (F.col("event_ts") > F.timestamp_micros(now - 7 * MICROS_PER_DAY)) & (F.col("event_ts") <= F.timestamp_micros(now))
    sends = sent.where(positive() & recent & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_sends"))
    left = unsubscribes.where(positive() & F.col("user_id").isNotNull()).select("user_id", F.lit(True).alias("_left")).distinct()
    holders = users.select(normalized_email().alias("email"), "user_id").where(F.col("email").rlike(DELIVERABLE)).distinct()
    totals = holders.join(sends, "user_id", "left").join(left, "user_id", "left").groupBy("email").agg(
        F.min("user_id").alias("user_id"),
        F.coalesce(F.sum("_sends"), F.lit(0)).alias("sends_7d"),
        F.max("_left").alias("_left"),
    )
    decision = F.when(F.col("_left"), "unsubscribed").when(F.col("sends_7d") > max_per_week, "capped").otherwise("mail")
    return totals.select("email", "user_id", "sends_7d", decision.alias("decision"))
