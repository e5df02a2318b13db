"""Reproducible random samples of recipients per campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.operators.joins import broadcast_if, estimated_distinct


def _uniform(draw: str) -> Column:
    """A 64-bit hash spread over [0, 1) in the same order as the hash."""
    return F.col(draw).cast("double") / F.lit(2.0**64) + F.lit(0.5)


def _lowest(rows: DataFrame, k: int) -> DataFrame:
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("campaign_id").orderBy("_draw", "user_id")))
    return ranked.where(F.col("_rank") <= k)


def recipient_sample(sent: DataFrame, per_campaign: int = 100, seed: int = 42, margin: float = 10.0) -> DataFrame:
    """Up to ``per_campaign`` distinct recipients per campaign, drawn uniformly at random.

    Every (campaign, recipient) pair gets a pseudo-random draw from a seeded
    64-bit hash of the pair, and each campaign keeps its ``per_campaign``
    lowest draws: all subsets of that size are equally likely, draws of
    different campaigns are independent, and the same seed gives the same
    sample.

    No campaign is ever sorted whole. Each campaign first keeps only the
    pairs whose draw, read as a number in [0, 1), is below
    ``(k + m * sqrt(k) + m) / n`` for its ``n`` recipients, ``m`` being
    ``margin`` (10). About ``k + 10 * sqrt(k) + 10`` pairs pass, ten
    standard deviations above ``k``, and the filter runs map-side however
    large the campaign is: the per-campaign sizes are broadcast when an
    estimate of the campaign count proves them small. Only the survivors
    are ranked. A campaign left with fewer than ``min(k, n)``
    survivors (odds around 1e-23) is ranked again over all its pairs, so the
    result is always exactly the ``k`` lowest draws.
    """
    k = per_campaign
    recipients = (
        sent.where(positive() & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
        .select("campaign_id", "user_id")
        .distinct()
        .withColumn("_draw", F.xxhash64(F.lit(seed), "campaign_id", "user_id"))
    )
    sizes = recipients.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    campaigns = estimated_distinct(sent.where(F.col("campaign_id").isNotNull()), {"campaigns": ["campaign_id"]})
    sizes = broadcast_if(sizes, campaigns["campaigns"])
    keep_below = F.least(F.lit(1.0), F.lit(k + margin * k**0.5 + margin) / F.col("_n"))
    survivors = recipients.join(sizes, "campaign_id", "inner").where(_uniform("_draw") < keep_below)
    first = _lowest(survivors.drop("_n"), k)
    counts = first.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_got"))
    short = sizes.join(counts, "campaign_id", "left").where(
        F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_n"), F.lit(k))
    ).select("campaign_id")
    complete = first.join(short, "campaign_id", "left_anti")
    redone = _lowest(recipients.join(short, "campaign_id", "left_semi"), k)
    return complete.select("campaign_id", "user_id").unionByName(redone.select("campaign_id", "user_id"))
