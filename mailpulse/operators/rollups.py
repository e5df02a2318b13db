"""Roll-ups and rankings over the campaign scorecard and the audience shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import month_start, normalized_team, parse_text_date
from mailpulse.operators.ranking import top_k_per_group
from mailpulse.sources.schemas import FEED_KINDS


def _count_true(c: str) -> F.Column:
    return F.count(F.when(F.col(c), F.lit(1)))


def team_scorecard_rollup(scorecard: DataFrame) -> DataFrame:
    """Per normalized team: scorecard rows and how many met each target, and all four."""
    flags = [f"campaign_{k}_positive" for k in FEED_KINDS]
    all_met = F.col(flags[0])
    for f in flags[1:]:
        all_met = all_met & F.col(f)
    return scorecard.groupBy(normalized_team().alias("team")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        _count_true("campaign_sent_positive").alias("sent_met"),
        _count_true("campaign_open_positive").alias("open_met"),
        _count_true("campaign_click_positive").alias("click_met"),
        _count_true("campaign_unsubscribe_positive").alias("unsubscribe_met"),
        F.count(F.when(all_met, F.lit(1))).alias("all_met"),
    )


def category_attainment_summary(scorecard: DataFrame) -> DataFrame:
    """Per stored category: rows, open targets met and mean open and click percents."""
    return scorecard.groupBy("campaign_category").agg(
        F.count(F.lit(1)).alias("campaigns"),
        _count_true("campaign_open_positive").alias("open_met"),
        F.avg("campaign_actual_open_percent").alias("avg_open_percent"),
        F.avg("campaign_actual_click_percent").alias("avg_click_percent"),
    )


def attainment_trend_by_month(scorecard: DataFrame) -> DataFrame:
    """Per campaign start month: scorecard rows and open and click targets met."""
    return scorecard.groupBy(month_start(parse_text_date("course_campaign_start_date")).alias("start_month")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        _count_true("campaign_open_positive").alias("open_met"),
        _count_true("campaign_click_positive").alias("click_met"),
    )


def top_campaigns_by_open_rate(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct campaign results with the highest open percent.

    A distributed top-k (``orderBy`` + ``limit``) picks the rows; only those
    ``n`` are numbered.
    """
    results = (
        scorecard.where(F.col("campaign_actual_open_percent").isNotNull())
        .select("campaign_result_key", "campaign_actual_open_percent", "campaign_actual_open")
        .distinct()
    )
    order = [
        F.col("campaign_actual_open_percent").desc(),
        F.col("campaign_actual_open").desc_nulls_last(),
        F.col("campaign_result_key").asc(),
    ]
    top = results.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *results.columns)


def top_states_per_campaign(state_shares: DataFrame, k: int = 3) -> DataFrame:
    """Per campaign, the ``k`` state rows with the largest share."""
    order = [F.col("state_share").desc(), F.col("user_state").asc_nulls_last()]
    ranked = top_k_per_group(state_shares, ["campaign_id"], order, k, rank_col="rank")
    return ranked.select("campaign_id", F.col("rank").cast("int").alias("rank"), "user_state", "state_share")


def target_gap_report(scorecard: DataFrame) -> DataFrame:
    """How far each scorecard row is above (positive) or below (negative) each target.

    Sent, open and click gaps are actual minus target percent; the
    unsubscribe gap is target minus actual, so that for every kind a gap of
    zero or more (strictly more for unsubscribe) means the target was met.
    ``nearest_gap`` is the smallest of the four, the campaign's weakest
    result; NULL gaps (no percent or no target) are left out of it.
    """
    gaps = {
        "sent_gap": F.col("campaign_actual_sent_percent") - F.col("campaign_agenda_sent"),
        "open_gap": F.col("campaign_actual_open_percent") - F.col("campaign_agenda_open"),
        "click_gap": F.col("campaign_actual_click_percent") - F.col("campaign_agenda_click"),
        "unsubscribe_gap": F.col("campaign_agenda_unsubscribe") - F.col("campaign_actual_unsubscribe_percent"),
    }
    met = sum(F.col(f"campaign_{k}_positive").cast("int") for k in FEED_KINDS)
    return scorecard.select(
        "campaign_result_key",
        "campaign_id",
        "course_campaign_name",
        "digital_marketing_team",
        *[c.alias(name) for name, c in gaps.items()],
        F.least(*gaps.values()).alias("nearest_gap"),
        met.alias("targets_met"),
    )
