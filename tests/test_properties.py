"""Scorecard properties on generated inputs, and equivalence with the step-by-step plan."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import campaign, campaigns_df, event, events_df
from support import data_dir, normalized
from mailpulse.operators import metrics
from mailpulse.sources.schemas import FEED_KINDS
from mailpulse.sources.tables import Tables

IDS = st.sampled_from([1, 2, 3, None])
NAMES = st.sampled_from(["A", "B", "A ", None])
STATUSES = st.sampled_from([None, 0, 1, 1, 2, -1])
TARGETS = st.one_of(st.none(), st.integers(min_value=-5, max_value=150))

catalogue_rows = st.lists(st.tuples(IDS, NAMES, TARGETS, TARGETS, TARGETS, TARGETS), min_size=1, max_size=6)
feed_rows = st.lists(st.tuples(IDS, NAMES, STATUSES), min_size=0, max_size=25)


def _expected(catalogue, feeds):
    tallies = {}
    for kind, rows in feeds.items():
        acc = defaultdict(lambda: [0, 0, 0])  # total, non-null count, rows
        for cid, name, status in rows:
            if cid is None or name is None:
                continue
            a = acc[(cid, name)]
            a[2] += 1
            if status is not None:
                a[0] += status
                a[1] += 1
        tallies[kind] = acc
    out = []
    for cid, name, t_sent, t_open, t_click, t_unsub in catalogue:
        key = (cid, name)
        if cid is None or name is None or not all(key in tallies[k] for k in FEED_KINDS):
            continue
        metrics_row = {}
        for kind, target, higher in (("sent", t_sent, True), ("open", t_open, True), ("click", t_click, True), ("unsubscribe", t_unsub, False)):
            total, n, _ = tallies[kind][key]
            pct = int(total / n * 100) if n else None
            flag = False if pct is None or target is None else (pct >= target if higher else pct < target)
            metrics_row[kind] = (pct, total if n else None, flag)
        out.append((metrics_row["sent"], metrics_row["open"], metrics_row["click"], metrics_row["unsubscribe"], cid, name))
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(catalogue=catalogue_rows, sent=feed_rows, opens=feed_rows, clicks=feed_rows, unsubs=feed_rows,
       parts=st.integers(min_value=1, max_value=5))
def test_scorecard_matches_a_plain_computation(spark, catalogue, sent, opens, clicks, unsubs, parts):
    feeds_rows = {"sent": sent, "open": opens, "click": clicks, "unsubscribe": unsubs}
    campaigns = campaigns_df(spark, [campaign(c, n, s, o, k, u) for c, n, s, o, k, u in catalogue]).repartition(parts)
    feeds = {
        kind: events_df(spark, [event(c, n, status=s) for c, n, s in rows]).repartition(parts)
        for kind, rows in feeds_rows.items()
    }
    got = Counter(
        (
            (r.campaign_actual_sent_percent, r.campaign_actual_sent, r.campaign_sent_positive),
            (r.campaign_actual_open_percent, r.campaign_actual_open, r.campaign_open_positive),
            (r.campaign_actual_click_percent, r.campaign_actual_click, r.campaign_click_positive),
            (r.campaign_actual_unsubscribe_percent, r.campaign_actual_unsubscribe, r.campaign_unsubscribe_positive),
            r.campaign_id,
            r.course_campaign_name,
        )
        for r in metrics.campaign_scorecard(campaigns, feeds).collect()
    )
    assert got == _expected(catalogue, feeds_rows)


def test_one_aggregation_equals_joining_the_four_attainments(spark):
    t = Tables(spark, data_dir("sf0.01"))
    campaigns = t.campaigns().dropDuplicates()
    feeds = t.feeds()
    key = "campaign_result_key"
    parts = [metrics.attainment(campaigns, feeds[k], k) for k in FEED_KINDS]
    m = {k: metrics.METRICS[k] for k in FEED_KINDS}
    step = parts[0]
    for kind, part in zip(FEED_KINDS[1:], parts[1:]):
        step = step.join(part.select(key, m[kind].percent, m[kind].total, m[kind].flag), key, "inner")
    columns = metrics.campaign_scorecard(campaigns, feeds).columns
    assert normalized(step.select(*columns).collect()) == normalized(metrics.campaign_scorecard(campaigns, feeds).collect())


def test_results_ignore_input_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    base = metrics.campaign_scorecard(t.campaigns(), t.feeds()).collect()
    shuffled = {k: df.repartition(7, F.rand(seed=3)) for k, df in t.feeds().items()}
    again = metrics.campaign_scorecard(t.campaigns().repartition(3), shuffled).collect()
    assert normalized(base) == normalized(again)
