"""Campaign rates, target attainment and the campaign scorecard.

One description per feed kind (its target column and which way the target
points) drives every step, so the four kinds cannot drift apart.

The scorecard is planned as a single aggregation: the four feeds are tagged
with their kind, unioned and grouped once on the campaign key, and the
campaign catalogue is joined once. That is one shuffle of the feeds, with
partial (map-side) aggregation collapsing every hot campaign to one row per
task before anything crosses the network, instead of four aggregations and
seven joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import (
    campaign_result_key,
    flag_at_least,
    flag_below,
    truncated_percent,
)
from mailpulse.sources.schemas import CAMPAIGN_COLUMNS, FEED_KINDS, SCORECARD_COLUMNS
from mailpulse.sources.tables import tag_feeds

KEY_COLUMNS = ["campaign_id", "course_campaign_name"]


@dataclass(frozen=True)
class Metric:
    """How one feed kind is scored against its campaign target."""

    kind: str
    target: str
    higher_is_better: bool

    @property
    def percent(self) -> str:
        return f"campaign_actual_{self.kind}_percent"

    @property
    def total(self) -> str:
        return f"campaign_actual_{self.kind}"

    @property
    def flag(self) -> str:
        return f"campaign_{self.kind}_positive"

    def met(self):
        """Sent, open and click pass on a tie; unsubscribe must stay strictly below."""
        if self.higher_is_better:
            return flag_at_least(self.percent, self.target)
        return flag_below(self.percent, self.target)


METRICS = {
    "sent": Metric("sent", "campaign_agenda_sent", True),
    "open": Metric("open", "campaign_agenda_open", True),
    "click": Metric("click", "campaign_agenda_click", True),
    "unsubscribe": Metric("unsubscribe", "campaign_agenda_unsubscribe", False),
}


def feed_rate(feed: DataFrame, kind: str) -> DataFrame:
    """Per (campaign_id, name) of one feed: key, truncated percent and total.

    NULL ids and names form their own groups. The total sums ``event_status``
    as stored (NULL if no status is set); the percent divides it by the count
    of non-NULL statuses. Every row counts, repeats too.
    """
    m = METRICS[kind]
    return (
        feed.groupBy(*KEY_COLUMNS)
        .agg(F.sum("event_status").alias("_total"), F.count("event_status").alias("_n"))
        .select(
            *KEY_COLUMNS,
            campaign_result_key().alias("campaign_result_key"),
            truncated_percent("_total", "_n").alias(m.percent),
            F.col("_total").alias(m.total),
        )
    )


def attainment(campaigns: DataFrame, feed: DataFrame, kind: str) -> DataFrame:
    """Each catalogue row with its rate in one feed and whether its target was met.

    Campaign rows join rates on the exact (id, name) pair, which is the same
    as joining on the text key because the numeric id cannot contain ``'_'``.
    A NULL id or name never matches; a catalogue row stored d times gives d
    rows.
    """
    m = METRICS[kind]
    rates = feed_rate(feed.where(F.col("campaign_id").isNotNull() & F.col("course_campaign_name").isNotNull()), kind)
    return campaigns.join(rates.drop("campaign_result_key"), KEY_COLUMNS, "inner").select(
        *CAMPAIGN_COLUMNS,
        campaign_result_key().alias("campaign_result_key"),
        m.percent,
        m.total,
        m.met().alias(m.flag),
    )


def feed_tallies(feeds: dict[str, DataFrame], *also_by: Column) -> DataFrame:
    """One row per campaign key (and value of ``also_by``) present in any feed, with per-kind tallies.

    For each kind: ``<kind>_total`` (sum of statuses), ``<kind>_n`` (non-NULL
    statuses) and ``<kind>_rows`` (all rows, so a feed holding only NULL
    statuses still marks the campaign present).
    """
    tagged = tag_feeds(feeds, *KEY_COLUMNS, "event_status", *also_by).where(
        F.col("campaign_id").isNotNull() & F.col("course_campaign_name").isNotNull()
    )
    aggs = []
    for kind in feeds:
        is_kind = F.col("feed") == F.lit(kind)
        aggs += [
            F.sum(F.when(is_kind, F.col("event_status"))).alias(f"{kind}_total"),
            F.count(F.when(is_kind, F.col("event_status"))).alias(f"{kind}_n"),
            F.count(F.when(is_kind, F.lit(1))).alias(f"{kind}_rows"),
        ]
    return tagged.groupBy(*[c for c in tagged.columns if c not in ("feed", "event_status")]).agg(*aggs)


def campaign_scorecard(campaigns: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Sent, open, click and unsubscribe results against targets per campaign.

    A campaign appears only if its key has at least one row in every feed; a
    catalogue row stored d times appears d times.
    """
    return scorecard_from_tallies(campaigns, feed_tallies(feeds))


def scorecard_from_tallies(campaigns: DataFrame, tallies: DataFrame, *kept: str) -> DataFrame:
    """The scorecard from per-key tallies (see ``feed_tallies``) and the catalogue, with ``kept`` columns of the tallies."""
    present = None
    for kind in FEED_KINDS:
        cond = F.col(f"{kind}_rows") > 0
        present = cond if present is None else present & cond
    tallies = tallies.where(present)

    metric_cols = {}
    for kind in FEED_KINDS:
        m = METRICS[kind]
        metric_cols[m.percent] = truncated_percent(f"{kind}_total", f"{kind}_n")
        metric_cols[m.total] = F.col(f"{kind}_total")

    joined = campaigns.join(tallies, KEY_COLUMNS, "inner").select(
        *CAMPAIGN_COLUMNS,
        campaign_result_key().alias("campaign_result_key"),
        *[c.alias(name) for name, c in metric_cols.items()],
        *kept,
    )
    flags = {METRICS[k].flag: METRICS[k].met() for k in FEED_KINDS}
    return joined.select(*[flags[c].alias(c) if c in flags else F.col(c) for c in SCORECARD_COLUMNS], *kept)


def scorecard_preview(scorecard: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` scorecard rows in a fixed order, numbered ``preview_rank``.

    Order: campaign_id, then name in code-point order, then every remaining
    column in output order, all ascending with NULLs first. The sort runs as
    a distributed top-k; only the ``n`` survivors are numbered.
    """
    rest = [c for c in scorecard.columns if c not in KEY_COLUMNS]
    order = [F.col(c).asc_nulls_first() for c in KEY_COLUMNS + rest]
    top = scorecard.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("preview_rank"), *scorecard.columns)
