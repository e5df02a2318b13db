"""Ranges of open rates against drawing contacts anew, and rate shifts against trying every cut."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from builders import T0, event, events_df
from mailpulse.operators import rates
from mailpulse.plans import reports
from support import data_dir


def test_ranges_equal_those_of_drawn_contacts(spark):
    draw = np.random.default_rng(1)
    rows = {}
    for r in reports.Tables(spark, data_dir("sf0.1")).feed("open").select("campaign_id", "user_id", "event_status").collect():
        if None not in tuple(r) and r.event_status in (0, 1):
            contact = rows.setdefault(r.campaign_id, {}).setdefault(r.user_id, [0, 0])
            contact[0] += 1
            contact[1] += r.event_status
    got = {r.campaign_id: r for r in reports.open_rate_confidence(spark, data_dir("sf0.1")).collect()}
    assert got.keys() == rows.keys()
    checked = 0
    for campaign, contacts in rows.items():
        n, o = np.array(list(contacts.values())).T
        r = got[campaign]
        assert (r.contacts, r.open_rows, r.opens) == (len(n), n.sum(), o.sum())
        assert 0 <= r.low_percent <= r.high_percent <= 100 and abs(r.open_percent - 100 * o.sum() / n.sum()) < 1e-9
        if len(n) >= 100 and min(o.sum(), n.sum() - o.sum()) >= 30 and checked < 60:
            times = draw.multinomial(len(n), np.full(len(n), 1 / len(n)), 10_000)
            low, high = np.percentile(100 * (times @ o) / (times @ n), [2.5, 97.5])
            assert max(abs(r.low_percent - low), abs(r.high_percent - high)) < (high - low) / 10, campaign
            checked += 1
    assert checked > 20


def cost(rows, opens, cuts):
    total = 0.0
    for a, b in zip((0, *cuts), (*cuts, len(rows))):
        share = opens[a:b].sum() / rows[a:b].sum()
        total += (rows[a:b] * (opens[a:b] / rows[a:b] - share) ** 2).sum()
    return total


@pytest.mark.parametrize("seed", range(8))
def test_stretches_are_the_cheapest_cut(seed):
    draw = np.random.default_rng(seed)
    days = int(draw.integers(1, 11))
    rows = draw.integers(1, 60, days).astype(float)
    opens = draw.binomial(rows.astype(int), np.where(np.arange(days) < days / 2, 0.2, 0.7)).astype(float)
    share = opens / rows
    noise = [(share[i] - share[i + 1]) ** 2 / (1 / rows[i] + 1 / rows[i + 1]) for i in range(days - 1)]
    penalty = 3 * np.log(days) * np.mean(noise) if noise else 0
    best = min(
        (round(cost(rows, opens, cuts) + penalty * (len(cuts) + 1), 9), len(cuts), cuts)
        for k in range(days) for cuts in combinations(range(1, days), k)
    )
    assert tuple(first for first, _ in rates.stretches(rows, opens))[1:] == best[2]


def test_shift_of_a_team(spark):
    """Made-up team whose mails are opened by one in five until March 11th, then by four in five."""
    rows = [
        event(1, "A", user=u, status=int(u < (2 if day < 8 else 8)), ts=T0 + dt.timedelta(days=day), team=" na_sea_growth")
        for day in range(16) for u in range(10)
    ] + [event(1, "A", status=2), event(1, "A", status=None), event(1, "A", team=None)]
    got = sorted(map(tuple, rates.open_rate_shifts(events_df(spark, rows)).collect()), key=lambda r: (str(r[0]), r[1]))
    first = T0.date()
    assert got == [
        ("NA_SEA_GROWTH", first, first + dt.timedelta(days=7), 80, 16, 20.0),
        ("NA_SEA_GROWTH", first + dt.timedelta(days=8), first + dt.timedelta(days=15), 80, 64, 80.0),
        (None, first, first, 1, 1, 100.0),
    ]
