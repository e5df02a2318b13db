"""Contacts get products that contacts with the same taste liked."""

from __future__ import annotations

import random

from builders import event, events_df
from mailpulse.operators.recommendation import next_product_recommendation
from mailpulse.plans import reports
from support import data_dir

TASTES = (["a1", "a2", "a3", "a4"], ["b1", "b2", "b3", "b4"])


def test_taste_of_similar_contacts(spark):
    """Made-up contacts of two tastes, each of whom opened two of four products, and some who opened nothing."""
    draw = random.Random(7)
    opens = [event(1, "A", user=u, product=p) for u in range(1, 201) for p in draw.sample(TASTES[u % 2], 2)]
    opens += [event(1, "A", user=u, product="a1") for u in range(2, 61, 2)]
    clicks = [event(1, "A", user=3, product="b2"), event(1, "A", user=None), event(1, "A", product=None), event(1, "A", status=0)]
    sent = [event(1, "A", user=u) for u in (1, 1, 500, 501, None)]
    got = {r.user_id: r for r in next_product_recommendation(*(events_df(spark, rows) for rows in (sent, opens, clicks))).collect()}
    assert got.keys() == {*range(1, 201), 500, 501}
    assert all(got[u].marketing_product in TASTES[u % 2] and got[u].learned for u in range(1, 201))
    assert all(tuple(got[u])[1:] == ("a1", None, False) for u in (500, 501))


def test_nobody_reacted(spark):
    none = events_df(spark, [])
    assert next_product_recommendation(events_df(spark, [event(1, "A")]), none, none).count() == 0


def test_every_recipient_has_one_product(spark):
    rows = reports.next_product_recommendation(spark, data_dir("sf0.01")).collect()
    recipients = reports.Tables(spark, data_dir("sf0.01")).feed("sent").where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert len({r.user_id for r in rows}) == len(rows) >= recipients
    assert all(r.marketing_product is not None for r in rows)
