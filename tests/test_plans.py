"""Physical plans: pruned scans, no all-pairs joins, no per-row Python, no single-task funnels."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from support import data_dir
from mailpulse.plans import reports


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


FEED_SCALE = [
    "campaign_scorecard",
    "sent_rate",
    "open_attainment",
    "device_share",
    "state_share",
    "audience_report",
    "campaign_funnel",
    "user_engagement_profile",
    "dormant_recipients",
    "sends_after_unsubscribe",
    "frequency_capping_report",
    "daily_feed_volume",
    "monthly_team_trend",
    "rolling_7day_open_rate",
    "cohort_engagement_retention",
    "response_time_stats",
    "state_open_rate",
    "device_engagement_rates",
    "open_latency_histogram",
    "best_send_hour",
    "orphan_campaign_events",
    "unknown_user_events",
    "duplicate_event_rows",
    "campaign_window_violations",
    "date_format_quality",
    "approx_distinct_recipients",
    "recipient_sample",
    "campaign_audience_overlap",
    "keyed_users_full_key",
    "identity_dimension",
    "geography_dimension",
    "keyed_users",
    "team_dimension",
    "device_dimension",
    "audience_report_all_states",
    "top_states_per_campaign",
    "team_scorecard_rollup",
    "target_gap_report",
    "feed_freshness",
    "late_arrivals",
    "event_type_mismatch",
    "campaigns_missing_feed",
    "approx_response_time_quantiles",
    "heavy_hitter_recipients",
    "identity_resolution",
]


def _single_partition_inputs(plan: str) -> list[str]:
    """The input line of every exchange that gathers all rows into one partition."""
    inputs = []
    for section in plan.split("\n\n"):
        lines = section.splitlines()
        if any(line.startswith("Arguments: SinglePartition") for line in lines):
            inputs += [line for line in lines if line.startswith("Input")]
    return inputs


@pytest.mark.parametrize("name", FEED_SCALE)
def test_no_all_pairs_join_no_row_python_no_single_task(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.01")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan, f"{name} plans {forbidden}"
    # only rows bounded by the task count may meet in one task: the per-partition
    # row counts of key numbering, or the partial buffers of a global aggregate
    for line in _single_partition_inputs(plan):
        columns = re.findall(r"(\w+)#\d+", line)
        bounded = {"_part", "_rows", "count", "sum", "min", "max"}
        assert columns and all(c in bounded for c in columns), f"{name} gathers {line} into one task"


def test_scorecard_scans_only_what_it_needs(spark):
    plan = _plan(reports.campaign_scorecard(spark, data_dir("sf0.01")))
    feed_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<campaign_id:bigint,course_campaign_name:string,event_status")]
    assert len(feed_schemas) == 4
    assert all(line.strip().endswith("event_status:int>") for line in feed_schemas)
    assert plan.count("PushedFilters: [IsNotNull(campaign_id), IsNotNull(course_campaign_name)]") == 5
    assert plan.count("Exchange hashpartitioning") <= 1


def test_audience_preaggregates_opens_before_the_user_join(spark):
    plan = _plan(reports.audience_report(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<campaign_id:bigint,user_id:bigint>" in plan
    assert "ReadSchema: struct<user_id:bigint,user_state:string,user_device_type:string>" in plan


def test_heavy_hitters_use_python_only_per_partition(spark):
    plan = _plan(reports.heavy_hitter_recipients(spark, data_dir("sf0.01")))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_partial_key_lookups_drop_null_keys_at_the_scan(spark):
    plan = _plan(reports.keyed_users(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(user_state), IsNotNull(user_device_type), IsNotNull(user_name)]" in plan
    assert "PushedFilters: [IsNotNull(user_name)]" in plan
