"""Joins of a large table to a lookup table whose size is only known at run time.

A lookup built with ``distinct`` over a few low-cardinality columns (device
types, states) is tiny in practice, but nothing in the data bounds it. A
shuffle join on such a key would put every row of a popular value into one
task, so the lookup is broadcast when its size is checked to be small, and
joined by a regular shuffle join (with adaptive skew splitting) when it is
not. The size comes from a bound known before the lookup is built, or
from one approximate-distinct pass that sizes several lookups at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def estimated_distinct(df: DataFrame, groups: dict[str, list[str]]) -> dict[str, float]:
    """Estimated distinct value combinations of several column groups, in one pass.

    Used to size lookups built with ``distinct`` before building them: one
    HyperLogLog aggregation (about 5% error) sizes all of them at once. A
    combination that is entirely NULL counts as one more value.
    """
    aggs = [
        (F.approx_count_distinct(F.struct(*cols)) if len(cols) > 1 else F.approx_count_distinct(cols[0])).alias(name)
        for name, cols in groups.items()
    ]
    row = df.agg(*aggs).first()
    return {name: float(row[name]) + 1 for name in groups}


def broadcast_if(lookup: DataFrame, estimated_rows: float, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when its estimated size is within ``max_rows``."""
    return F.broadcast(lookup) if estimated_rows * 1.1 <= max_rows else lookup
