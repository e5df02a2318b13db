"""Approximate, sampled, graph and learned reports against brute force or held-out labels."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from builders import event, events_df
from support import data_dir, duckdb_rows, normalized
from mailpulse.operators import approx, sampling
from mailpulse.operators.ranking import top_k_per_group
from mailpulse.plans import reports
from mailpulse.sources.tables import Tables

FOLDERS = ("odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_recipient_estimates_within_five_percent(spark, folder):
    tables = data_dir(folder)
    _, exact = duckdb_rows(tables, """SELECT campaign_id, count(DISTINCT user_id) FROM email_sent_events
                                      WHERE campaign_id IS NOT NULL GROUP BY campaign_id""")
    got = {r.campaign_id: r.recipients_estimate for r in reports.approx_distinct_recipients(spark, tables).collect()}
    assert set(got) == {c for c, _ in exact}
    for cid, n in exact:
        assert abs(got[cid] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_data_values_within_one_percent_of_rank(spark, folder):
    tables = data_dir(folder)
    feeds = Tables(spark, tables).feeds()
    got = {r.feed: r for r in reports.approx_response_time_quantiles(spark, tables).collect()}
    for kind, df in feeds.items():
        values = sorted(r[0] for r in df.where("user_response_time >= 0").select("user_response_time").collect())
        row = got[kind]
        assert row.responses == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = q * len(values)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of the data"
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_cover_every_large_recipient(spark, folder):
    tables = data_dir(folder)
    _, exact = duckdb_rows(tables, "SELECT user_id, count(*) FROM email_sent_events WHERE user_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in exact)
    got = {r.user_id: r.sends_estimate for r in reports.heavy_hitter_recipients(spark, tables).collect()}
    counts = dict(exact)
    for uid, n in counts.items():
        if n >= 0.001 * total:
            assert uid in got
    for uid, est in got.items():
        assert counts[uid] >= 0.0005 * total
        assert abs(est - counts[uid]) <= 0.0001 * total


def test_heavy_hitters_found_across_many_partitions(spark):
    # made-up sends: one hot recipient spread thinly over many partitions
    rows = [event(1, "A", user=i % 5000) for i in range(20000)] + [event(1, "A", user=99999) for _ in range(60)]
    sent = events_df(spark, rows).repartition(40)
    got = {r.user_id: r.sends_estimate for r in approx.heavy_hitter_recipients(sent, share=0.002).collect()}
    assert got == {99999: 60}


def _jaccard_truth(pairs):
    sets = defaultdict(set)
    for c, u in pairs:
        sets[c].add(u)
    sets = {c: s for c, s in sets.items() if len(s) >= 50}
    ids = sorted(sets)
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for i, a in enumerate(ids) for b in ids[i + 1:]}


def test_overlap_finds_planted_similar_campaigns(spark):
    rng = random.Random(3)
    base = list(range(1000, 1400))
    rows, truth_pairs = [], []
    # made-up audiences: campaigns 1-3 share most recipients, 4-6 share some, 7-9 are unrelated
    audiences = {
        1: base[:300], 2: base[30:330], 3: base[60:360],
        4: base[:200] + list(range(5000, 5150)), 5: base[100:300] + list(range(6000, 6100)),
        6: rng.sample(base, 120) + list(range(7000, 7200)),
        7: list(range(8000, 8100)), 8: list(range(9000, 9060)), 9: list(range(9500, 9540)),
    }
    for cid, users in audiences.items():
        for u in users:
            rows.append(event(cid, f"C{cid}", user=u, status=1))
            truth_pairs.append((cid, u))
        rows.append(event(cid, f"C{cid}", user=424242, status=0))
    truth = _jaccard_truth(truth_pairs)
    got = {(r.campaign_a, r.campaign_b): r.jaccard for r in approx.campaign_audience_overlap(events_df(spark, rows)).collect()}
    for pair, j in truth.items():
        if j >= 0.5:
            assert pair in got
        if pair in got:
            assert j >= 0.3 and abs(got[pair] - j) <= 0.05


@pytest.mark.parametrize("folder", FOLDERS)
def test_overlap_on_tables_matches_brute_force(spark, folder):
    tables = data_dir(folder)
    _, pairs = duckdb_rows(tables, """SELECT DISTINCT campaign_id, user_id FROM email_sent_events
                                      WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL""")
    truth = _jaccard_truth(pairs)
    got = {(r.campaign_a, r.campaign_b): r.jaccard for r in reports.campaign_audience_overlap(spark, tables).collect()}
    assert {p for p, j in truth.items() if j >= 0.5} <= set(got)
    assert all(truth[p] >= 0.3 and abs(truth[p] - j) <= 0.05 for p, j in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_recipient_sample_sizes_membership_and_repeatability(spark, folder):
    tables = data_dir(folder)
    _, pairs = duckdb_rows(tables, """SELECT DISTINCT campaign_id, user_id FROM email_sent_events
                                      WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL""")
    members = defaultdict(set)
    for c, u in pairs:
        members[c].add(u)
    sent = Tables(spark, tables).feed("sent")
    first = sampling.recipient_sample(sent, seed=5).collect()
    chosen = defaultdict(list)
    for r in first:
        chosen[r.campaign_id].append(r.user_id)
    assert set(chosen) == set(members)
    for c, users in chosen.items():
        assert len(users) == len(set(users)) == min(100, len(members[c]))
        assert set(users) <= members[c]
    assert Counter(map(tuple, sampling.recipient_sample(sent, seed=5).collect())) == Counter(map(tuple, first))
    other = {tuple(r) for r in sampling.recipient_sample(sent, seed=6).collect()}
    big = [c for c in members if len(members[c]) > 150]
    if big:
        assert other != {tuple(r) for r in first}


def test_sample_draws_every_recipient_about_equally(spark):
    # made-up campaign with 400 recipients; 100 are drawn per seed
    sent = events_df(spark, [event(1, "A", user=u) for u in range(400)])
    hits = Counter()
    for seed in range(40):
        hits.update(r.user_id for r in sampling.recipient_sample(sent, seed=seed).collect())
    assert len(hits) > 380
    assert max(hits.values()) < 30


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for uid, email in rows:
        find(uid)
        if email is not None:
            e = email.strip(" \t\n\r\f\v").lower()
            if e:
                by_email[e].append(uid)
    for ids in by_email.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for uid in parent:
        groups[find(uid)].add(uid)
    return {uid: (min(g), len(g)) for g in groups.values() for uid in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_groups_match_union_find(spark, folder):
    tables = data_dir(folder)
    _, rows = duckdb_rows(tables, "SELECT user_id, user_email FROM user_details")
    truth = _union_find_groups(rows)
    got = {r.user_id: (r.person_id, r.group_size) for r in reports.identity_resolution(spark, tables).collect()}
    assert got == truth


def test_identity_links_chains_transitively(spark):
    from mailpulse.operators.identity import identity_resolution
    from builders import user, users_df

    # made-up contacts: 5-4-3-2 chained through shared addresses, 9 alone
    u = users_df(spark, [
        user(5, email="A@x.test"), user(4, email=" a@x.test"), user(4, email="b@x.test"),
        user(3, email="B@X.TEST "), user(3, email="c@x.test"), user(2, email="c@x.test"), user(9, email=""),
    ])
    got = {r.user_id: (r.person_id, r.group_size) for r in identity_resolution(u).collect()}
    assert got == {5: (2, 4), 4: (2, 4), 3: (2, 4), 2: (2, 4), 9: (9, 1)}


@pytest.mark.parametrize(
    "name,feed,score,floor",
    [
        ("open_propensity_model", "email_open_events", "p_open", 0.6),
        ("click_propensity_model", "email_click_events", "p_click", 0.58),
        ("unsubscribe_risk_model", "email_unsubscribe_events", "p_unsubscribe", 0.56),
    ],
)
def test_propensity_models_rank_held_out_recipients(spark, name, feed, score, floor):
    tables = data_dir("sf0.01")
    scores = getattr(reports, name)(spark, tables)
    assert scores.count() == scores.select("campaign_id", "user_id").distinct().count()
    kind = {"email_open_events": "open", "email_click_events": "click", "email_unsubscribe_events": "unsubscribe"}[feed]
    users = Tables(spark, tables).users().select("user_id").distinct()
    labels = (
        Tables(spark, tables).feed(kind)
        .where(F.col("event_status").isin(0, 1) & (F.col("user_id") % 2 != 0))
        .join(users, "user_id", "left_semi")
        .select("campaign_id", "user_id", F.col("event_status").cast("double").alias("label"))
    )
    on = labels["campaign_id"].eqNullSafe(scores["campaign_id"]) & (labels["user_id"] == scores["user_id"])
    joined = labels.join(scores, on, "inner").select(labels["label"], scores[score])
    assert joined.count() == labels.count()
    assert joined.where((F.col(score) < 0) | (F.col(score) > 1)).count() == 0
    positives = joined.where("label = 1").count()
    if positives >= 200 and joined.count() - positives >= 200:
        auc = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(joined)
        assert auc >= floor


def test_segments_cover_every_recipient(spark):
    tables = data_dir("odd")
    seg = reports.user_segmentation(spark, tables)
    profile = reports.user_engagement_profile(spark, tables)
    assert seg.count() == profile.count() == seg.select("user_id").distinct().count()
    assert seg.where(F.col("segment").isNull()).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_best_send_hour_matches_zone_arithmetic(spark, folder):
    tables = data_dir(folder)
    _, opens = duckdb_rows(tables, """SELECT user_id, event_ts FROM email_open_events
                                      WHERE event_status = 1 AND event_ts IS NOT NULL AND user_id IS NOT NULL""")
    _, zones = duckdb_rows(tables, "SELECT DISTINCT user_id, user_timezone FROM user_details WHERE user_timezone IS NOT NULL")
    by_user = defaultdict(set)
    for uid, tz in zones:
        try:
            ZoneInfo(tz)
        except Exception:
            continue
        by_user[uid].add(tz)
    hours = defaultdict(Counter)
    for uid, ts in opens:
        for tz in by_user.get(uid, ()):
            hours[tz][ts.astimezone(ZoneInfo(tz)).hour] += 1
    expected = {}
    for tz, c in hours.items():
        best = min(c, key=lambda h: (-c[h], h))
        expected[tz] = (best, c[best], sum(c.values()))
    got = {r.user_timezone: (r.best_hour, r.best_hour_opens, r.total_opens) for r in reports.best_send_hour(spark, tables).collect()}
    assert got == expected


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(11)
    rows = [(g, rng.randint(0, 50), i) for i in range(3000) for g in [rng.choice([1, 1, 1, 2, 3])]]
    df = spark.createDataFrame(rows, "g int, v int, i int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 7, salt_buckets=5).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7]
        expected.update({(g, k + 1): r for k, r in enumerate(ranked)})
    assert {(r.g, r["rank"]): (r.g, r.v, r.i) for r in got} == expected


def test_all_states_report_keeps_every_label(spark):
    tables = data_dir("odd")
    report = reports.audience_report_all_states(spark, tables)
    fixed = reports.audience_report(spark, tables)
    assert report.columns[:9] == fixed.columns[:9]
    states = Tables(spark, tables).users().select("user_state").distinct().collect()
    labels = {r.user_state.replace(" ", "_") for r in states if r.user_state is not None}
    state_cols = report.columns[9:]
    assert len(state_cols) == len(labels)
    common = [c for c in fixed.columns[9:] if c in labels]
    assert common
    cols = fixed.columns[:9] + common
    assert normalized(report.select(*cols).collect()) == normalized(fixed.select(*cols).collect())


@pytest.mark.parametrize("margin", [10.0, -3.0])
def test_sample_is_exactly_the_lowest_draws_even_when_the_prefilter_falls_short(spark, margin):
    # made-up sends: one large campaign and two small ones
    rows = [event(1, "A", user=u) for u in range(3000)] + [event(2, "B", user=u) for u in range(40)]
    rows += [event(3, "C", user=u) for u in range(150)]
    sent = events_df(spark, rows)
    got = {(r.campaign_id, r.user_id) for r in sampling.recipient_sample(sent, per_campaign=50, seed=9, margin=margin).collect()}
    draws = {r.campaign_id: [] for r in sent.select("campaign_id").distinct().collect()}
    for r in sent.select("campaign_id", "user_id", F.xxhash64(F.lit(9), "campaign_id", "user_id").alias("d")).distinct().collect():
        draws[r.campaign_id].append((r.d, r.user_id))
    expected = {(c, u) for c, ds in draws.items() for _, u in sorted(ds)[:50]}
    assert got == expected
