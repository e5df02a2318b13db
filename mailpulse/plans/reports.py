"""Reports over one folder of tables, each a function of (spark, tables_dir).

These read the tables lazily through ``Tables`` and hand them to the
operators; nothing runs until the caller acts on the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailpulse.operators import audience as aud
from mailpulse.operators import approx, attribution, breakdowns, coverage, engagement, history, identity, journeys, metrics, models
from mailpulse.operators import quality, rates, recommendation, rollups, sampling, sequences, survival, trends
from mailpulse.operators import dimensions as dims
from mailpulse.sources.schemas import FEED_TABLES
from mailpulse.sources.tables import Tables


def _scorecard(t: Tables) -> DataFrame:
    return metrics.campaign_scorecard(t.campaigns(), t.feeds())


def sent_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.feed_rate(Tables(spark, tables_dir).feed("sent"), "sent")


def open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.feed_rate(Tables(spark, tables_dir).feed("open"), "open")


def click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.feed_rate(Tables(spark, tables_dir).feed("click"), "click")


def unsubscribe_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.feed_rate(Tables(spark, tables_dir).feed("unsubscribe"), "unsubscribe")


def sent_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.attainment(t.campaigns(), t.feed("sent"), "sent")


def open_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.attainment(t.campaigns(), t.feed("open"), "open")


def click_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.attainment(t.campaigns(), t.feed("click"), "click")


def unsubscribe_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return metrics.attainment(t.campaigns(), t.feed("unsubscribe"), "unsubscribe")


def campaign_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scorecard(Tables(spark, tables_dir))


def scorecard_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.scorecard_preview(_scorecard(Tables(spark, tables_dir)))


def device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aud.device_share(_scorecard(t), t.feed("open"), t.users(), t.campaigns().count())


def state_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aud.state_share(_scorecard(t), t.feed("open"), t.users(), t.campaigns().count())


def device_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.device_pivot(device_share(spark, tables_dir))


def state_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aud.state_pivot(state_share(spark, tables_dir))


def audience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aud.audience_report(_scorecard(t), t.feed("open"), t.users(), campaign_rows=t.campaigns().count())


def team_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.team_dimension(Tables(spark, tables_dir).campaigns())


def geography_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.geography_dimension(Tables(spark, tables_dir).users())


def device_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.device_dimension(Tables(spark, tables_dir).users())


def identity_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.identity_dimension(Tables(spark, tables_dir).users())


def keyed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.keyed_users(Tables(spark, tables_dir).users())


def keyed_users_full_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.keyed_users_full_key(Tables(spark, tables_dir).users())


def campaign_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.campaign_funnel(Tables(spark, tables_dir).feeds())


def team_scorecard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.team_scorecard_rollup(_scorecard(Tables(spark, tables_dir)))


def category_attainment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_attainment_summary(_scorecard(Tables(spark, tables_dir)))


def attainment_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.attainment_trend_by_month(_scorecard(Tables(spark, tables_dir)))


def top_campaigns_by_open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.top_campaigns_by_open_rate(_scorecard(Tables(spark, tables_dir)))


def top_states_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.top_states_per_campaign(state_share(spark, tables_dir))


def product_open_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return breakdowns.product_open_click_rates(t.feed("open"), t.feed("click"))


def state_open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return breakdowns.state_open_rate(t.feed("open"), t.users())


def device_engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return breakdowns.device_engagement_rates(t.feed("open"), t.feed("click"), t.users())


def best_send_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return breakdowns.best_send_hour(t.feed("open"), t.users())


def response_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.response_time_stats(Tables(spark, tables_dir).feeds())


def open_latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return breakdowns.open_latency_histogram(t.feed("open"), t.users())


def user_engagement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.user_engagement_profile(Tables(spark, tables_dir).feeds())


def dormant_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return engagement.dormant_recipients(t.feed("sent"), t.feed("open"))


def suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.suppression_list(Tables(spark, tables_dir).feed("unsubscribe"))


def sends_after_unsubscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return engagement.sends_after_unsubscribe(t.feed("sent"), t.feed("unsubscribe"))


def frequency_capping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.frequency_capping_report(Tables(spark, tables_dir).feed("sent"))


def daily_feed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_feed_volume(Tables(spark, tables_dir).feeds())


def monthly_team_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trends.monthly_team_trend(t.feed("sent"), t.feed("open"))


def rolling_7day_open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_7day_open_rate(Tables(spark, tables_dir).feed("open"))


def cohort_engagement_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trends.cohort_engagement_retention(t.feed("sent"), t.feed("open"))


def duplicate_campaign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_campaign_keys(Tables(spark, tables_dir).campaigns())


def malformed_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.malformed_team_names(Tables(spark, tables_dir).campaigns())


def shared_name_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_name_users(Tables(spark, tables_dir).users())


def shared_email_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_email_users(Tables(spark, tables_dir).users())


def user_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_attribute_conflicts(Tables(spark, tables_dir).users())


def date_format_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.date_format_quality(t.campaigns(), t.feeds(), FEED_TABLES)


def campaign_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.campaign_window_violations(t.campaigns(), t.feeds())


def campaigns_missing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.campaigns_missing_feed(t.campaigns(), t.feeds())


def orphan_campaign_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_campaign_events(t.campaigns(), t.feeds())


def unknown_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unknown_user_events(t.feeds(), t.users())


def duplicate_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_event_rows(Tables(spark, tables_dir).feeds())


def event_status_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_status_anomalies(Tables(spark, tables_dir).feeds())


def event_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_type_mismatch(Tables(spark, tables_dir).feeds())


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(Tables(spark, tables_dir).feeds())


def audience_report_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aud.audience_report_all_states(_scorecard(t), t.feed("open"), t.users(), campaign_rows=t.campaigns().count())


def approx_distinct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_recipients(Tables(spark, tables_dir).feed("sent"))


def approx_response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_response_time_quantiles(Tables(spark, tables_dir).feeds())


def heavy_hitter_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_recipients(Tables(spark, tables_dir).feed("sent"))


def campaign_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.campaign_audience_overlap(Tables(spark, tables_dir).feed("sent"))


def recipient_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.recipient_sample(Tables(spark, tables_dir).feed("sent"))


def identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_resolution(Tables(spark, tables_dir).users())


def open_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.propensity_scores(t.feed("open"), t.users(), t.campaigns(), "p_open")


def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.propensity_scores(t.feed("click"), t.users(), t.campaigns(), "p_click")


def unsubscribe_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.propensity_scores(t.feed("unsubscribe"), t.users(), t.campaigns(), "p_unsubscribe")


def user_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.user_segmentation(t.feeds(), t.users())


def target_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.target_gap_report(_scorecard(Tables(spark, tables_dir)))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_freshness(Tables(spark, tables_dir).feeds())


def audience_report_by_normalized_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audience report with states matched to their column whatever their case and padding."""
    t = Tables(spark, tables_dir)
    users = aud.with_listed_states(t.users())
    return aud.audience_report(_scorecard(t), t.feed("open"), users, campaign_rows=t.campaigns().count())


def audience_adjusted_open_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aud.audience_adjusted_open_index(t.feed("open"), t.users())


def send_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.send_journeys(Tables(spark, tables_dir).feeds())


def campaign_catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.catalogue_history(Tables(spark, tables_dir).campaign_exports())


def scorecard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.scorecard_history(t.campaigns(), t.feeds())


def team_unsubscribe_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return survival.team_unsubscribe_survival(t.feed("sent"), t.feed("unsubscribe"))


def open_rate_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.open_rate_confidence(Tables(spark, tables_dir).feed("open"))


def open_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.open_rate_shifts(Tables(spark, tables_dir).feed("open"))


def team_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution.team_click_attribution(t.feed("sent"), t.feed("click"))


def campaigns_covering_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.campaigns_covering_audience(Tables(spark, tables_dir).feed("sent"))


def unsubscribe_mail_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sequences.unsubscribe_mail_sequences(t.feed("sent"), t.feed("unsubscribe"))


def next_product_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recommendation.next_product_recommendation(t.feed("sent"), t.feed("open"), t.feed("click"))
