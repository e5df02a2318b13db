"""Stored team keys, exports for others, types recovered from text, and states matched loosely.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from builders import T0, campaign, campaigns_df, event, feeds, statuses, user, users_df
from mailpulse.operators import audience as aud
from mailpulse.operators import history, metrics
from mailpulse.plans import jobs, reports, runs
from mailpulse.sources.files import inferred_types
from mailpulse.sources.schemas import CAMPAIGN_EXPORT_SCHEMA

from support import data_dir, normalized


def _exports(spark, *teams_by_month):
    rows = [
        (dt.datetime(2025, month, 1), *campaign(i, f"C{i}", team=team))
        for month, teams in enumerate(teams_by_month, 1) for i, team in enumerate(teams)
    ]
    return spark.createDataFrame(rows, CAMPAIGN_EXPORT_SCHEMA)


def test_team_keys_stay_when_exports_are_added_or_repeated(spark, scratch_dir):
    months = [["NA_SEA_B", "NA_SEA_C"], ["NA_SEA_C", "NA_SEA_A", None], ["EU", "NA_SEA_B"]]
    store = os.path.join(scratch_dir, uuid.uuid4().hex)
    for n in (1, 2, 2, 3):
        keys = history.update_team_dimension(spark, _exports(spark, *months[:n]), store)
    got = {r.marketing_key: (r.team_value, r.marketing_place) for r in keys.collect()}
    assert got == {1: ("NA_SEA_B", "SEA"), 2: ("NA_SEA_C", "SEA"), 3: (None, None), 4: ("NA_SEA_A", "SEA"), 5: ("EU", None)}
    at_once = history.update_team_dimension(spark, _exports(spark, *months), os.path.join(scratch_dir, uuid.uuid4().hex))
    assert normalized(at_once.collect()) == normalized(keys.collect())


def test_pseudonyms_link_contacts_without_naming_them(spark, scratch_dir):
    f = feeds(spark, [event(1, "A", user=u) for u in (7, 7, -7, None, 2**62)], [event(1, "A", user=7)])

    def export(secret):
        rows = jobs.export_pseudonymized_feeds(f, secret, os.path.join(scratch_dir, uuid.uuid4().hex)).collect()
        assert "user_id" not in rows[0] and "user_name" not in rows[0] and len(rows) == 6
        return [r.contact_token for r in rows if r.feed == "sent"], [r.contact_token for r in rows if r.feed == "open"]

    sent, opened = export("made-up secret")
    assert len(set(sent) - {None}) == 3 and sent.count(None) == 1
    assert opened[0] in sent and sent.count(opened[0]) == 2
    assert sorted(map(str, export("made-up secret")[0])) == sorted(map(str, sent))
    assert not set(export("another")[0]) & (set(sent) - {None})


def test_types_come_back_from_text(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, 5_000_000_000, True, "2025-01-31", " x, \"y\"\nz", None, "12", dt.datetime(2025, 1, 1, 5)),
         (2, 1, None, None, "  ", "", " 13", None)],
        "a int, b bigint, c boolean, d string, e string, f string, g string, h timestamp",
    )
    got = inferred_types(df, os.path.join(scratch_dir, uuid.uuid4().hex)).collect()
    assert [r.position for r in got] == list(range(1, 9))
    assert [r.inferred_type for r in got] == ["int", "bigint", "boolean", "date", "string", "string", "int", "timestamp"]
    assert [r.filled_values for r in got] == [2, 2, 1, 1, 1, 0, 2, 1]
    assert [r.declared_type for r in got][3:5] == ["string", "string"]


def test_scorecard_columns_come_back_as_declared(spark):
    got = [r for r in runs.inferred_type_report(spark, data_dir("sf0.01")).collect() if r.source == "scorecard"]
    assert len(got) == len(metrics.SCORECARD_COLUMNS)
    numbers = {r.column_name: (r.inferred_type, r.declared_type) for r in got if r.column_name.endswith(("_percent", "_positive", "_id"))}
    assert all(inferred == declared for inferred, declared in numbers.values())


def test_states_match_whatever_their_case_and_padding(spark):
    half = statuses(1, "A", [1, 0])
    opens = half + [event(1, "A", user=u, status=0) for u in range(2, 8)]
    f = feeds(spark, half, opens, half, half)
    states = ["new york", " New York", "New_York\t", "NEW YORK", "Delaware", None, "ohio"]
    users = users_df(spark, [user(i, state=s) for i, s in enumerate(states, 1)])
    scorecard = metrics.campaign_scorecard(campaigns_df(spark, [campaign(1, "A", open_=10)]), f)
    row = aud.audience_report(scorecard, f["open"], aud.with_listed_states(users), campaign_rows=1).first()
    assert row.New_York == 5 and row.Ohio == 1 and row.Texas is None and row.mobile == 8


def test_loosely_matched_states_never_count_less(spark):
    tables = data_dir("sf0.01")
    strict, loose = [f(spark, tables).collect() for f in (reports.audience_report, reports.audience_report_by_normalized_state)]
    def key(row):
        return tuple(str(v) for v in row[:9])

    assert [key(r) for r in sorted(strict, key=key)] == [key(r) for r in sorted(loose, key=key)]
    def total(rows):
        return sum(v or 0 for r in rows for v in r[9:])

    assert total(loose) > total(strict)


def test_all_states_report_numbers_labels_that_other_columns_have(spark):
    half = statuses(1, "A", [1, 0])
    labels = ["Mobile", "Ohio", "ohio", "ohio_2", "campaign_id", "Texas"]
    f = feeds(spark, half, half + [event(1, "A", user=u) for u in range(2, 7)], half, half)
    users = users_df(spark, [user(i, state=s) for i, s in enumerate(labels, 1)])
    scorecard = metrics.campaign_scorecard(campaigns_df(spark, [campaign(1, "A", open_=10)]), f)
    report = aud.audience_report_all_states(scorecard, f["open"], users, campaign_rows=1)
    assert report.columns[-6:] == ["Mobile_2", "Ohio", "Texas", "campaign_id_2", "ohio_2", "ohio_2_2"]
    row = report.first()
    assert (row.mobile, row.Mobile_2, row.Ohio, row.ohio_2, row.ohio_2_2, row.campaign_id_2) == (7, 2, 1, 1, 1, 1)


def test_text_that_looks_like_a_time_stays_text(spark, scratch_dir):
    df = spark.createDataFrame([("2024-01", T0), ("2024-02", T0)], "a string, b timestamp")
    got = inferred_types(df, os.path.join(scratch_dir, uuid.uuid4().hex)).collect()
    assert [r.inferred_type for r in got] == ["string", "timestamp"]


def test_user_dimensions_can_hold_one_row_per_user(spark, scratch_dir):
    users = os.path.join(scratch_dir, uuid.uuid4().hex)
    users_df(spark, [user(i, name="Same Name") for i in range(5)]).write.parquet(os.path.join(users, "user_details.parquet"))
    inputs = jobs.JobInputs.from_folder(users)
    out = os.path.join(scratch_dir, uuid.uuid4().hex)
    assert jobs.user_dimensions_job(spark, inputs, out).count() == 25
    assert jobs.user_dimensions_job(spark, inputs, out, full_key=True).count() == 5
