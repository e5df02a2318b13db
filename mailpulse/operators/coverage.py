"""A short list of campaigns that together reach most contacts.

Campaigns are chosen greedily: always the one that adds most new contacts.
Counting all campaigns anew after every choice would take one pass each, so
each pass looks at the leading campaigns together. Contacts are counted by
which of the leaders reached them, at most 2^LEADERS patterns, and from these
the next choices follow exactly, for as long as a leader adds at least as
many contacts as the best campaign outside could, whose count can only fall.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.sources.workspace import shared_folder

LEADERS = 12

COVER_SCHEMA = "position int, campaign_id bigint, new_contacts bigint, reached_contacts bigint, reached_percent double"


def _campaign(campaign_id: int):
    return F.lit(campaign_id).cast("bigint")


def next_choices(patterns: dict[int, int], leaders: list[int], outside: tuple[int, int] | None) -> list[tuple[int, int]]:
    """(campaign_id, new contacts) in order of choice, as far as the patterns decide it.

    ``patterns`` counts contacts by the set of leaders that reached them, one bit
    each. ``outside`` is the (contacts, campaign_id) of the best other campaign.
    """
    chosen, left = [], dict(enumerate(leaders))
    while left:
        gains = {bit: sum(n for p, n in patterns.items() if p >> bit & 1) for bit in left}
        bit = min(left, key=lambda b: (-gains[b], left[b]))
        if not gains[bit] or outside and (-gains[bit], left[bit]) > (-outside[0], outside[1]):
            break
        chosen.append((left.pop(bit), gains[bit]))
        patterns = {p: n for p, n in patterns.items() if not p >> bit & 1}
    return chosen


def campaigns_covering_audience(sent: DataFrame, percent: float = 90.0) -> DataFrame:
    """Campaigns in order of choice until ``percent`` of all contacts with a successful send are reached.

    One row per choice: the contacts it adds, those reached so far, and their
    percentage of all. Of campaigns that add equally many, the smallest id is chosen.
    Contacts reached by the same campaigns are counted as one row throughout.
    """
    spark = sent.sparkSession
    shared_folder(spark)
    reached = sent.where(positive() & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    by_contact = reached.groupBy("user_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
    waiting = by_contact.groupBy("campaigns").agg(F.count(F.lit(1)).alias("contacts")).checkpoint()
    audience = waiting.agg(F.sum("contacts")).first()[0] or 0
    rows, total = [], 0
    while 100 * total < percent * audience:
        gains = waiting.select(F.explode("campaigns").alias("campaign_id"), "contacts").groupBy("campaign_id")
        best = gains.agg(F.sum("contacts").alias("gain")).orderBy(F.desc("gain"), "campaign_id").limit(LEADERS + 1).collect()
        leaders = [r.campaign_id for r in best[:LEADERS]]
        bits = [F.array_contains("campaigns", _campaign(c)).cast("int") * (1 << i) for i, c in enumerate(leaders)]
        patterns = waiting.groupBy(reduce(add, bits).alias("pattern")).agg(F.sum("contacts").alias("contacts")).collect()
        outside = (best[LEADERS].gain, best[LEADERS].campaign_id) if len(best) > LEADERS else None
        choices = next_choices({r.pattern: r.contacts for r in patterns}, leaders, outside)
        for campaign_id, new in choices:
            if 100 * total >= percent * audience:
                break
            total += new
            rows.append((len(rows) + 1, campaign_id, new, total, 100 * total / audience))
        taken = F.array(*(_campaign(c) for c, _ in choices))
        waiting = waiting.where(~F.arrays_overlap("campaigns", taken)).checkpoint()
    return spark.createDataFrame(rows, COVER_SCHEMA)
