"""Hand-computed results for the semantic corner cases of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import campaign, campaigns_df, event, feeds, statuses, user, users_df
from mailpulse.functions.expressions import extract_place, truncated_percent
from mailpulse.operators import audience as aud
from mailpulse.operators import metrics


@pytest.mark.parametrize("total,count,expected", [(2, 3, 66), (29, 100, 28), (29, 50, 57), (0, 5, 0), (None, 0, None)])
def test_percent_divides_multiplies_then_truncates(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "t long, n long")
    assert df.select(truncated_percent("t", "n").alias("p")).first().p == expected


def test_rate_ignores_null_statuses_and_counts_every_row(spark):
    rows = statuses(7, "C", [1, 0, None]) + statuses(7, "C", [2, -1])
    rate = metrics.feed_rate(feeds(spark, opens=rows)["open"], "open").first()
    assert rate.campaign_actual_open == 2 and rate.campaign_actual_open_percent == 50
    assert rate.campaign_result_key == "7_C"


def test_null_name_gives_null_key_and_no_scorecard_row(spark):
    f = feeds(spark, *[statuses(1, None, [1])] * 4)
    rate = metrics.feed_rate(f["sent"], "sent").first()
    assert rate.campaign_result_key is None
    sc = metrics.campaign_scorecard(campaigns_df(spark, [campaign(1, None)]), f)
    assert sc.count() == 0


def test_feed_with_only_null_statuses_keeps_campaign(spark):
    c = campaigns_df(spark, [campaign(1, "A")])
    f = feeds(spark, statuses(1, "A", [1]), statuses(1, "A", [1]), statuses(1, "A", [1]), statuses(1, "A", [None, None]))
    row = metrics.campaign_scorecard(c, f).first()
    assert row.campaign_actual_unsubscribe is None
    assert row.campaign_actual_unsubscribe_percent is None
    assert row.campaign_unsubscribe_positive is False


def test_tie_passes_except_for_unsubscribe_and_null_target_fails(spark):
    c = campaigns_df(spark, [campaign(1, "A", 50, 50, 50, 50), campaign(2, "B", None, None, None, None)])
    half = [1, 0]
    f = feeds(spark, *[statuses(1, "A", half) + statuses(2, "B", half)] * 4)
    rows = {r.campaign_id: r for r in metrics.campaign_scorecard(c, f).collect()}
    a, b = rows[1], rows[2]
    assert (a.campaign_sent_positive, a.campaign_open_positive, a.campaign_click_positive) == (True, True, True)
    assert a.campaign_unsubscribe_positive is False
    assert not any([b.campaign_sent_positive, b.campaign_open_positive, b.campaign_click_positive, b.campaign_unsubscribe_positive])


def test_campaign_missing_from_one_feed_is_absent_and_repeats_repeat(spark):
    c = campaigns_df(spark, [campaign(1, "A"), campaign(1, "A"), campaign(2, "B")])
    everywhere = statuses(1, "A", [1])
    f = feeds(spark, everywhere + statuses(2, "B", [1]), everywhere + statuses(2, "B", [1]), everywhere + statuses(2, "B", [1]), everywhere)
    ids = sorted(r.campaign_id for r in metrics.campaign_scorecard(c, f).collect())
    assert ids == [1, 1]


def test_names_match_exactly(spark):
    c = campaigns_df(spark, [campaign(1, "A")])
    f = feeds(spark, *[statuses(1, "A ", [1])] * 4)
    assert metrics.campaign_scorecard(c, f).count() == 0


def _open_positive_setup(spark, users, opens):
    c = campaigns_df(spark, [campaign(1, "A", open_=0)])
    everywhere = statuses(1, "A", [1])
    f = feeds(spark, everywhere, opens, everywhere, everywhere)
    sc = metrics.campaign_scorecard(c, f)
    return sc, f["open"], users_df(spark, users)


def test_share_counts_rows_of_any_status(spark):
    sc, opens, users = _open_positive_setup(spark, [user(1, device="tablet")], statuses(1, "A", [1, 1, 0]))
    rows = aud.device_share(sc, opens, users).collect()
    assert [(r.user_device_type, r.share) for r in rows] == [("tablet", 3)]


def test_null_device_forms_group_with_zero_share(spark):
    sc, opens, users = _open_positive_setup(spark, [user(1, device=None)], statuses(1, "A", [1]))
    rows = aud.device_share(sc, opens, users).collect()
    assert [(r.user_device_type, r.share) for r in rows] == [(None, 0)]


def test_unlisted_values_keep_an_all_null_row(spark):
    sc, opens, users = _open_positive_setup(spark, [user(1, device="desktop", state="Vermont")], statuses(1, "A", [1]))
    report = aud.audience_report(sc, opens, users).collect()
    assert len(report) == 1
    counts = [report[0][c] for c in list(aud.DEVICE_REPORT_ORDER) + list(aud.STATE_PIVOT_VALUES)]
    assert len(counts) == 51 and all(v is None for v in counts)


def test_space_and_underscore_states_share_one_pivot_cell(spark):
    users = [user(1, state="New York"), user(2, state="New_York")]
    opens = statuses(1, "A", [1], user_id=1) + statuses(1, "A", [1], user_id=2)
    sc, o, u = _open_positive_setup(spark, users, opens)
    shares = aud.state_share(sc, o, u)
    assert sorted((r.user_state, r.state_share) for r in shares.collect()) == [("New_York", 1), ("New_York", 1)]
    assert aud.state_pivot(shares).first()["New_York"] == 2


@pytest.mark.parametrize(
    "team,place",
    [("a_b_c", "b"), ("_b", "b"), ("a__c", ""), ("a", None), ("a_", None), ("", None), (None, None), ("NA-BOS-GROWTH", None)],
)
def test_place_is_second_piece_or_null(spark, team, place):
    df = spark.createDataFrame([(team,)], "t string")
    assert df.select(extract_place("t").alias("p")).first().p == place


def test_open_rate_rows_without_partner_drop_out(spark):
    sc, opens, users = _open_positive_setup(spark, [user(1)], statuses(1, "A", [1], user_id=99) + [event(1, "A", user=None)])
    assert aud.device_share(sc, opens, users).count() == 0
