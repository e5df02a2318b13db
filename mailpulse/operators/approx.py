"""Approximate answers where exact ones would cost a shuffle of everything.

* Distinct recipients per campaign use HyperLogLog++ sketches that merge
  map-side, so only one small sketch per campaign and task is shuffled.
* Response-time quantiles use Spark's mergeable quantile summaries.
* Heavy hitters are found without shuffling a count for every recipient: a
  recipient holding at least a share ``phi`` of all rows must hold at least
  ``phi`` of the rows of some partition, so each partition nominates only
  its own local heavy hitters, and exact counts are taken for the nominees.
* Audience overlap uses MinHash signatures built by a plain ``min``
  aggregation and locality-sensitive banding to find candidate pairs, so
  campaigns are never compared all against all; candidates are then scored
  with their exact Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.operators.joins import broadcast_if
from mailpulse.sources.tables import tag_feeds


def approx_distinct_recipients(sent: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-NULL recipients per campaign_id, any status.

    The sketch counts small campaigns nearly exactly and starts small, so many
    small campaigns need little memory.
    """
    return (
        sent.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).cast("double").alias("recipients_estimate"))
    )


def approx_response_time_quantiles(feeds: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90 and p99 of non-negative response minutes per feed.

    The rank error of each quantile is at most ``1 / accuracy`` of the count.
    """
    tagged = tag_feeds(feeds, "user_response_time").where(F.col("user_response_time") >= 0)
    q = F.percentile_approx("user_response_time", [0.5, 0.9, 0.99], accuracy)
    return tagged.groupBy("feed").agg(F.count(F.lit(1)).alias("responses"), q.alias("_q")).select(
        "feed",
        "responses",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def _local_heavy_hitters(share: float):
    """Nominates at most ``1 / share`` recipients of a partition, among them all with at least ``share`` of its rows."""
    kept = math.ceil(1 / share)

    def nominate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["user_id"].value_counts(), fill_value=0)
            if len(counts) > kept:
                # taking the same off every counter costs a recipient less than 1 / kept of the rows
                counts -= counts.nlargest(kept + 1).iloc[-1]
                counts = counts[counts > 0]
        yield pd.DataFrame({"user_id": pd.Series(counts.index, dtype="int64")})

    return nominate


def heavy_hitter_recipients(sent: DataFrame, share: float = 0.001) -> DataFrame:
    """Recipients holding at least ``share`` of all sent rows with a recipient, with their counts.

    Each partition nominates at most ``1 / share`` recipients, among them all
    with at least that share of its own rows; any recipient at the global
    share is nominated somewhere. The nominees are then counted exactly in a
    second pass that keeps only their rows, and the total is a scalar
    subquery, so nothing is collected to the driver. The nominee list is
    broadcast when its bound (partitions times ``1 / share``) is small and
    shuffled otherwise.
    """
    rows = sent.where(F.col("user_id").isNotNull()).select("user_id")
    nominees = rows.mapInPandas(_local_heavy_hitters(share), "user_id long").distinct()
    # each partition nominates at most 1 / share recipients, which bounds the list before it is built
    bound = rows.rdd.getNumPartitions() * math.ceil(1 / share)
    total = rows.select(F.count(F.lit(1))).scalar()
    counted = (
        rows.join(broadcast_if(nominees, bound), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sends_estimate"))
    )
    return counted.where(F.col("sends_estimate") >= F.lit(share) * total)


MINHASH_BANDS = 96
MINHASH_ROWS_PER_BAND = 3


def campaign_recipients(sent: DataFrame, min_recipients: int = 50) -> DataFrame:
    """Distinct (campaign_id, user_id) with a status-1 send, for campaigns with enough recipients."""
    recipients = (
        sent.where(positive() & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
        .select("campaign_id", "user_id")
        .distinct()
    )
    sizes = recipients.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("recipients"))
    return recipients.join(sizes.where(F.col("recipients") >= min_recipients), "campaign_id", "inner")


def minhash_signatures(recipients: DataFrame, hashes: int) -> DataFrame:
    """Per campaign, the minimum of each of ``hashes`` seeded 64-bit hashes of its recipients."""
    return recipients.groupBy("campaign_id").agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("user_id"))).alias(f"h{i}") for i in range(hashes)]
    )


def candidate_pairs(signatures: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """Campaign pairs (a < b) whose signatures agree on every row of at least one band."""
    buckets = signatures.select(
        "campaign_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("bucket"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("_b"),
    ).select("campaign_id", "_b.band", "_b.bucket")
    a = buckets.select(F.col("campaign_id").alias("campaign_a"), "band", "bucket")
    b = buckets.select(F.col("campaign_id").alias("campaign_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"], "inner").where(F.col("campaign_a") < F.col("campaign_b")).select(
        "campaign_a", "campaign_b"
    ).distinct()


def likely_pairs(pairs: DataFrame, signatures: DataFrame, min_jaccard: float) -> DataFrame:
    """Those ``pairs`` whose signatures agree often enough for a similarity of ``min_jaccard``.

    The share of equal hashes estimates the similarity. The bar lies seven
    standard errors below ``min_jaccard``, so that it leaves out about one such
    pair in 10^12.
    """
    hashes = [c for c in signatures.columns if c != "campaign_id"]
    margin = 7 * math.sqrt(min_jaccard * (1 - min_jaccard) / len(hashes))
    a, b = [signatures.select(F.col("campaign_id").alias(f"campaign_{s}"), F.array(*hashes).alias(f"_{s}")) for s in "ab"]
    equal = F.size(F.filter(F.zip_with("_a", "_b", lambda x, y: x == y), lambda same: same))
    compared = pairs.join(a, "campaign_a").join(b, "campaign_b")
    return compared.where(equal >= (min_jaccard - margin) * len(hashes)).select("campaign_a", "campaign_b")


def campaign_audience_overlap(
    sent: DataFrame,
    min_recipients: int = 50,
    min_jaccard: float = 0.5,
    bands: int = MINHASH_BANDS,
    rows_per_band: int = MINHASH_ROWS_PER_BAND,
) -> DataFrame:
    """Campaign pairs whose recipient sets have Jaccard similarity of at least ``min_jaccard``.

    With 96 bands of 3 rows a pair at similarity 0.5 becomes a candidate with
    probability 1 - (1 - 0.5^3)^96 > 0.99999, while a pair at 0.01 does so
    with probability below 0.0001. Candidates are scored exactly: their
    shared recipients (of pairs whose signatures don't rule them out) are
    counted by joining each candidate to its first
    campaign's recipients and those to the second campaign's.
    """
    recipients = campaign_recipients(sent, min_recipients)
    sizes = recipients.select("campaign_id", "recipients").distinct()
    signatures = minhash_signatures(recipients, bands * rows_per_band)
    pairs = likely_pairs(candidate_pairs(signatures, bands, rows_per_band), signatures, min_jaccard)
    left = recipients.select(F.col("campaign_id").alias("campaign_a"), "user_id")
    right = recipients.select(F.col("campaign_id").alias("campaign_b"), "user_id")
    shared = (
        pairs.join(left, "campaign_a", "inner")
        .join(right, ["campaign_b", "user_id"], "inner")
        .groupBy("campaign_a", "campaign_b")
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    size_a = sizes.select(F.col("campaign_id").alias("campaign_a"), F.col("recipients").alias("_na"))
    size_b = sizes.select(F.col("campaign_id").alias("campaign_b"), F.col("recipients").alias("_nb"))
    scored = shared.join(size_a, "campaign_a").join(size_b, "campaign_b").select(
        "campaign_a",
        "campaign_b",
        (F.col("_shared") / (F.col("_na") + F.col("_nb") - F.col("_shared"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= min_jaccard)
