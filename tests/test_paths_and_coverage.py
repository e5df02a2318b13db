"""Click credit, covering campaigns and mail sequences against plain computations over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from builders import T0, event, events_df
from mailpulse.operators import attribution, coverage, sequences
from mailpulse.plans.reports import Tables
from mailpulse.sources.workspace import shared_folder
from support import data_dir


def used_rows(df, *columns):
    """Rows of a feed that happened, with contact and time, as tuples."""
    rows = df.select("event_status", "user_id", "event_ts", *columns).collect()
    return [tuple(r)[1:] for r in rows if r.event_status == 1 and r.user_id is not None and r.event_ts is not None]


def random_feeds(spark, seed):
    """Made-up mails, clicks and unsubscribes of a few contacts over three months, with ties, repeats and missing values."""
    draw = random.Random(seed)

    def rows(n, **fixed):
        return [
            event(draw.choice([1, 2, 3, 4, 5, None]), "A", user=draw.choice([*range(1, 13), None]), status=draw.choice([1, 1, 1, 0, None]),
                  ts=T0 + dt.timedelta(days=draw.randrange(90)), team=draw.choice(["NA_SEA_X", " na_sea_x", "EU", "B", None]),
                  product=draw.choice(["p", "q", "r", None]), **fixed)
            for _ in range(n)
        ]

    sent = rows(150)
    clicks = rows(25)
    left = [event(1, "A", user=u, ts=T0 + dt.timedelta(days=draw.randrange(50, 90))) for u in range(1, 11) for _ in range(u % 2 + 1)]
    return events_df(spark, sent + sent[:10]), events_df(spark, clicks), events_df(spark, left)


def expected_credit(sent, clicks):
    mails = {(u, ts, (t.strip().upper() if t else ""), c) for u, ts, t, c in used_rows(sent, "digital_marketing_team", "campaign_id")}
    lines = defaultdict(list)
    for u, ts, team, c in mails:
        lines[u].append((ts, 0, team, c or 0))
    for u, ts in set(used_rows(clicks)):
        lines[u].append((ts, 1, "", 0))
    paths = []
    for line in lines.values():
        path = []
        for _, is_click, team, _ in sorted(line):
            if is_click and path:
                paths.append((path, True))
                path = []
            elif not is_click:
                path.append(team)
        if path:
            paths.append((path, False))
    follows = defaultdict(Counter)
    for path, clicked in paths:
        for a, b in zip(["start", *path], [*path, "click" if clicked else "end"]):
            follows[a][b] += 1

    def chance(without=None):
        states = list(follows)
        share = {s: 0.0 for s in states} | {"click": 1.0, "end": 0.0}
        for _ in range(3000):
            for s in states:
                share[s] = 0.0 if s == without else sum(n * share[x] for x, n in follows[s].items()) / follows[s].total()
        return share["start"]

    whole = chance()
    count = Counter(team for _, _, team, _ in mails)
    effect = {team: 1 - chance(team) / whole for team in count}
    clicked = sum(c for _, c in paths)
    return {t: (count[t], effect[t], clicked * effect[t] / sum(effect.values())) for t in count}


@pytest.mark.parametrize("seed", [1, 2, "sf0.01"])
def test_click_credit(spark, seed):
    if seed == "sf0.01":
        t = Tables(spark, data_dir(seed))
        sent, clicks = t.feed("sent"), t.feed("click")
    else:
        sent, clicks, _ = random_feeds(spark, seed)
    got = {r.team or "": tuple(r)[1:] for r in attribution.team_click_attribution(sent, clicks).collect()}
    expected = expected_credit(sent, clicks)
    assert got.keys() == expected.keys()
    for team, values in expected.items():
        assert np.allclose(got[team], values, atol=1e-6), team


def test_no_credit_without_clicks(spark):
    sent = events_df(spark, [event(1, "A"), event(1, "A", team=None)])
    none = events_df(spark, [])
    rows = {tuple(r) for r in attribution.team_click_attribution(sent, none).collect()}
    assert rows == {("NA_SEA_GROWTH", 1, None, None), (None, 1, None, None)}
    assert attribution.team_click_attribution(none, none).count() == 0


@pytest.mark.parametrize("seed", [3, "odd", "sf0.1"])
def test_covering_campaigns(spark, seed):
    sent = random_feeds(spark, seed)[0] if seed == 3 else Tables(spark, data_dir(seed)).feed("sent")
    reach = defaultdict(set)
    for r in sent.select("campaign_id", "user_id", "event_status").collect():
        if r.event_status == 1 and r.campaign_id is not None and r.user_id is not None:
            reach[r.campaign_id].add(r.user_id)
    audience = set().union(*reach.values())
    expected, covered = [], set()
    while 100 * len(covered) < 90 * len(audience):
        best = min(reach, key=lambda c: (-len(reach[c] - covered), c))
        new = len(reach[best] - covered)
        covered |= reach[best]
        expected.append((len(expected) + 1, best, new, len(covered), 100 * len(covered) / len(audience)))
    assert [tuple(r) for r in coverage.campaigns_covering_audience(sent).orderBy("position").collect()] == expected


def test_nobody_to_cover(spark):
    assert coverage.campaigns_covering_audience(events_df(spark, [event(None, "A")])).count() == 0


def holds(mails, sequence):
    rest = iter(mails)
    return all(p in rest for p in sequence)


@pytest.mark.parametrize("seed", [4, 5, "sf0.01"])
def test_mail_sequences(spark, seed):
    if seed == "sf0.01":
        t = Tables(spark, data_dir(seed))
        sent, unsubscribes, least = t.feed("sent"), t.feed("unsubscribe"), 20
    else:
        (sent, _, unsubscribes), least = random_feeds(spark, seed), 3
    left = {}
    for u, ts in used_rows(unsubscribes):
        left[u] = min(ts, left.get(u, ts))
    mails = defaultdict(list)
    for u, ts, p, _ in set(used_rows(sent, "marketing_product", "campaign_id")):
        if u in left and ts <= left[u] and p is not None:
            mails[u].append((ts, p))
    lists = [[p for _, p in sorted(m)] for m in mails.values()]
    products = sorted({p for m in lists for p in m})
    expected, frequent = {}, [()]
    while frequent:
        longer = {(*s, p): sum(holds(m, (*s, p)) for m in lists) for s, p in product(frequent, products)}
        longer = {s: n for s, n in longer.items() if n >= least and n / len(lists) >= 0.05}
        expected |= {s: (n, n / len(lists)) for s, n in longer.items() if len(s) > 1}
        frequent = list(longer)
    found = sequences.unsubscribe_mail_sequences(sent, unsubscribes, min_contacts=least).collect()
    assert expected and {tuple(r.products): (r.contacts, r.share) for r in found} == expected and len(found) == len(expected)


def test_nobody_unsubscribed(spark):
    assert sequences.unsubscribe_mail_sequences(events_df(spark, [event(1, "A")]), events_df(spark, [])).count() == 0


def test_long_histories_are_not_copied_for_every_sequence(spark):
    """25 made-up contacts who got the same twelve products, then one of their own, hold over 4,000 common sequences each."""
    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(shared_folder(spark)) for f in files)

    sent = [event(1, "A", user=u, ts=T0 + dt.timedelta(days=d), product=f"Product {d}") for u in range(25) for d in range(12)]
    sent += [event(1, "A", user=u, ts=T0 + dt.timedelta(days=15), product=f"Only for {u}") for u in range(25)]
    gone = [event(1, "A", user=u, ts=T0 + dt.timedelta(days=20)) for u in range(25)]
    sent, gone, before = events_df(spark, sent), events_df(spark, gone), stored()
    found = sequences.unsubscribe_mail_sequences(sent, gone).collect()
    assert len({tuple(r.products) for r in found}) == len(found) == 2**12 - 13 and {r.contacts for r in found} == {25}
    assert stored() - before < 500_000
