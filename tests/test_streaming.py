"""Streams resume where they stopped and end with the batch answer, whatever the batch boundaries."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import T0, event, events_df
from support import TABLES, assert_same_rows, data_dir, normalized
from mailpulse.plans import reports
from mailpulse.plans.sql import reference_sql
from mailpulse.sources.schemas import FEED_TABLES
from mailpulse.sources.tables import Tables
from mailpulse.streaming import reports as stream_reports
from mailpulse.streaming import alerts, sessions, upsert
from mailpulse.streaming.feeds import BatchLog, stream_feeds

PARTS = 4


def _split_tables(source: str, target: str, parts_present: int) -> None:
    """Copy the tables of ``source`` into folders of ``PARTS`` files in stored order.

    Only the first ``parts_present`` files of each feed are written; the rest
    are added by a later call, as newly exported files would be.
    """
    for table in TABLES:
        folder = os.path.join(target, f"{table}.parquet")
        os.makedirs(folder, exist_ok=True)
        data = pq.read_table(os.path.join(source, f"{table}.parquet"))
        if table not in FEED_TABLES.values():
            pq.write_table(data, os.path.join(folder, "part-0.parquet"))
            continue
        step = -(-data.num_rows // PARTS)
        for i in range(parts_present):
            path = os.path.join(folder, f"part-{i}.parquet")
            if not os.path.exists(path):
                pq.write_table(data.slice(i * step, step), path)


@pytest.fixture(scope="module")
def split_dirs(scratch_dir):
    root = tempfile.mkdtemp(prefix="streams-", dir=scratch_dir)
    half = os.path.join(root, "tables")
    _split_tables(data_dir("sf0.01"), half, PARTS // 2)
    return root, half


@pytest.fixture(autouse=True, params=[1, 20], ids=["snapshots", "batches"])
def snapshot_every(request, monkeypatch):
    """Every stream test runs with a snapshot after each run, and without any."""
    plain = BatchLog.compact
    monkeypatch.setattr(BatchLog, "compact", lambda log, spark: plain(log, spark, every=request.param))


def _run_twice(split_dirs, run):
    """Run on the first half of the files, add the rest, run again from the same state."""
    root, tables = split_dirs
    state = tempfile.mkdtemp(prefix="state-", dir=root)
    tables_now = tempfile.mkdtemp(prefix="tables-", dir=root)
    shutil.copytree(tables, tables_now, dirs_exist_ok=True)
    run(tables_now, state)
    _split_tables(data_dir("sf0.01"), tables_now, PARTS)
    return tables_now, run(tables_now, state)


def test_scorecard_stream_resumes_to_the_batch_result(spark, split_dirs):
    def run(tables, state):
        feeds = stream_feeds(spark, tables, max_files_per_trigger=1)
        return stream_reports.streaming_scorecard(spark, Tables(spark, tables).campaigns(), feeds, state)

    tables, result = _run_twice(split_dirs, run)
    expected = reports.campaign_scorecard(spark, tables)
    assert normalized(result.collect()) == normalized(expected.collect())


def test_hourly_opens_stream_resumes(spark, split_dirs):
    def run(tables, state):
        opens = stream_feeds(spark, tables, ("open",), max_files_per_trigger=1)["open"]
        return stream_reports.streaming_hourly_opens(spark, opens, state)

    tables, result = _run_twice(split_dirs, run)
    assert_same_rows(result, tables, reference_sql("streaming_hourly_opens"))


def test_spike_alerts_stream_resumes(spark, split_dirs):
    def run(tables, state):
        unsubscribes = stream_feeds(spark, tables, ("unsubscribe",), max_files_per_trigger=1)["unsubscribe"]
        return stream_reports.streaming_unsubscribe_spikes(spark, unsubscribes, state, threshold=2)

    tables, result = _run_twice(split_dirs, run)
    sql = reference_sql("streaming_unsubscribe_spikes").replace(">= 5", ">= 2")
    assert_same_rows(result, tables, sql)


def test_dedup_stream_emits_each_row_once(spark, split_dirs):
    def run(tables, state):
        return stream_reports.streaming_feed_dedup(spark, stream_feeds(spark, tables, max_files_per_trigger=1), state)

    tables, result = _run_twice(split_dirs, run)
    assert_same_rows(result, tables, reference_sql("deduplicated_feeds"))


def test_sessions_stream_merges_across_batches(spark, split_dirs):
    def run(tables, state):
        feeds = stream_feeds(spark, tables, ("open", "click"), max_files_per_trigger=1)
        return sessions.streaming_session_engagement(spark, feeds, state)

    tables, result = _run_twice(split_dirs, run)
    assert_same_rows(result, tables, reference_sql("streaming_session_engagement"))


@pytest.fixture
def lagging(spark, scratch_dir):
    """Feeds whose files come unevenly: clicks a week behind opens, and one open dated far ahead of its arrival.

    Yields a function that writes the files of one delivery and returns the folder. All events are made up.
    """
    root = tempfile.mkdtemp(prefix="lagging-", dir=scratch_dir)
    at = lambda day, minute=0: T0 + dt.timedelta(days=day, minutes=minute)
    opens = [event(1, "A", user=u, ts=at(d, m)) for d in (0, 1, 8) for u in (1, 2) for m in (0, 20, 70)]
    ahead = event(1, "A", user=9, ts=at(60), ingested=at(0))
    clicks = [event(2, "B", user=u, ts=at(d, 45), kind="click") for d in (0, 1) for u in (1, 2)]
    deliveries = [
        {"open": [opens[:6], [ahead, *opens[:2]]]},
        {"open": [opens[6:9], opens[9:12], opens[12:]]},
        {"click": [clicks + clicks[:1]], "open": [opens[3:8]], "sent": [opens[:3]], "unsubscribe": [opens[:9]]},
    ]

    def deliver(n: int) -> str:
        for kind, table in FEED_TABLES.items():
            for rows in deliveries[n].get(kind, []):
                events_df(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))
            os.makedirs(os.path.join(root, f"{table}.parquet"), exist_ok=True)
        return root

    return deliver


@pytest.mark.parametrize("report, kinds, sql", [
    (stream_reports.streaming_hourly_opens, "open", "streaming_hourly_opens"),
    (stream_reports.streaming_unsubscribe_spikes, "unsubscribe", None),
    (stream_reports.streaming_feed_dedup, None, "deduplicated_feeds"),
    (sessions.streaming_session_engagement, ("open", "click"), "streaming_session_engagement"),
])
def test_lagging_feeds_lose_no_row(spark, scratch_dir, lagging, report, kinds, sql):
    state = tempfile.mkdtemp(prefix="state-", dir=scratch_dir)
    for n in range(3):
        tables = lagging(n)
        feeds = stream_feeds(spark, tables, max_files_per_trigger=1)
        rows = feeds[kinds] if isinstance(kinds, str) else {k: feeds[k] for k in kinds or feeds}
        result = report(spark, rows, state) if sql or n == 2 else None
    if sql:
        for table in TABLES:  # the statement reads these too
            if table not in FEED_TABLES.values():
                shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tables)
        assert_same_rows(result, tables, reference_sql(sql))
    else:
        assert result.count() == 0


def _feeds_until(feeds, moment):
    return {kind: rows.where(F.col("ingested_at") < F.lit(moment)) for kind, rows in feeds.items()}


def test_upsert_gives_one_pass_result_in_any_grouping_of_days(spark, scratch_dir):
    tables = data_dir("odd")
    feeds = Tables(spark, tables).feeds()
    one = upsert.incremental_scorecard_upsert(spark, feeds, tempfile.mkdtemp(prefix="store-", dir=scratch_dir))
    store = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    days = sorted(r.day for r in upsert.day_tallies(feeds).select("day").distinct().collect())
    many = upsert.incremental_scorecard_upsert(spark, feeds, store, days[len(days) // 3 :: len(days) // 3])
    again = upsert.incremental_scorecard_upsert(spark, feeds, store)
    assert normalized(one.collect()) == normalized(many.collect()) == normalized(again.collect())
    assert_same_rows(many, tables, reference_sql("incremental_scorecard_upsert"))


def test_upsert_counts_rows_that_arrive_later_the_same_day(spark, scratch_dir):
    tables = data_dir("odd")
    feeds = Tables(spark, tables).feeds()
    store = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    middle = sorted(r[0] for r in feeds["sent"].select("ingested_at").collect())[500]
    noon = middle.replace(hour=12, minute=0)
    morning = _feeds_until(feeds, noon) | {"click": feeds["click"].where("false")}  # clicks haven't come at all
    upsert.incremental_scorecard_upsert(spark, morning, store)
    result = upsert.incremental_scorecard_upsert(spark, feeds, store)
    assert_same_rows(result, tables, reference_sql("incremental_scorecard_upsert"))


def test_upsert_counts_rows_without_arrival_time(spark, scratch_dir):
    feeds = Tables(spark, data_dir("odd")).feeds()
    blank = F.when(F.xxhash64("user_id") % 5 != 0, F.col("ingested_at"))
    feeds = {kind: rows.withColumn("ingested_at", blank) for kind, rows in feeds.items()}
    feeds["click"] = feeds["click"].withColumn("ingested_at", F.lit(None).cast("timestamp"))
    expected = normalized(upsert.day_tallies(feeds).groupBy(*upsert.TALLY_KEYS).agg(
        F.sum("rows"), F.sum("status_sum"), F.sum("status_count")
    ).collect())
    days = sorted(r.day for r in upsert.day_tallies(feeds).where("day IS NOT NULL").select("day").distinct().collect())
    store = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    for cut_offs in ([days[len(days) // 2]], [days[0]]):  # the second time the cut-off lies before what is merged
        assert normalized(upsert.incremental_scorecard_upsert(spark, feeds, store, cut_offs).collect()) == expected
    upsert.TallyStore(spark, store).apply(feeds, days[0])
    assert normalized(upsert.TallyStore(spark, store).table().collect()) == expected


def test_upsert_ignores_a_merge_stopped_before_its_record(spark, scratch_dir):
    tables = data_dir("odd")
    feeds = Tables(spark, tables).feeds()
    store_path = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    store = upsert.TallyStore(spark, store_path)
    # a merge that wrote its table but stopped before its record
    upsert.merge_tallies(store.table(), upsert.day_tallies(feeds)).write.parquet(os.path.join(store_path, "closed", "version=1"))
    assert store.version() == 0
    result = upsert.incremental_scorecard_upsert(spark, feeds, store_path)
    assert_same_rows(result, tables, reference_sql("incremental_scorecard_upsert"))


def test_unopened_mails_are_alerted_once_across_restarts(spark, split_dirs):
    def run(tables, state):
        return alerts.streaming_unopened_mail_alerts(spark, stream_feeds(spark, tables, ("sent", "open"), 1), state)

    tables, result = _run_twice(split_dirs, run)
    assert_same_rows(result, tables, reference_sql("streaming_unopened_mail_alerts"))


def test_silence_alone_raises_an_alert(spark, scratch_dir):
    """Made-up mails: opened in time, opened too late, never opened, and too fresh to judge."""
    def hours(n):
        return T0 + dt.timedelta(hours=n)

    sent = [event(1, "A", user=u, ts=T0) for u in (1, 2, 3)] + [event(1, "A", user=4, ts=hours(10))]
    opens = [event(1, "A", user=1, ts=hours(48)), event(1, "A", user=2, ts=hours(49))]
    tables, state = (tempfile.mkdtemp(dir=scratch_dir) for _ in range(2))
    got = []
    # later rows are other contacts' only, and fail; they just show that time goes on
    for number, late in enumerate((50, 72, 90)):
        for kind, rows in (("sent", sent), ("open", opens)):
            tick = event(9, "B", user=9, status=0, ts=hours(late))
            events_df(spark, (rows if not number else []) + [tick]).coalesce(1).write.mode("append").parquet(
                os.path.join(tables, f"{FEED_TABLES[kind]}.parquet")
            )
        found = alerts.streaming_unopened_mail_alerts(spark, stream_feeds(spark, tables, ("sent", "open")), state)
        got.append(sorted(r.user_id for r in found.collect()))
    assert got == [[], [2, 3], [2, 3, 4]]
