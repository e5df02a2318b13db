"""Top-k rows per group without sorting a whole hot group in one task.

A window partitioned by the group alone sends every row of a group to one
task, so a campaign holding a third of the data would be sorted by a single
task. Here rows are first spread over ``salt_buckets`` sub-groups by a hash,
each sub-group keeps only its own top k, and the final ranking runs over at
most ``k * salt_buckets`` survivors per group. The result is exact: a row in
a group's top k is also in its sub-group's top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Rows that tie on ``order`` take their ranks in any order.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
