"""The fact table's keys lead into its dimensions, and erased copies keep every campaign's results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mailpulse.operators import metrics
from mailpulse.plans import jobs
from mailpulse.plans.reports import Tables
from mailpulse.sources.files import read_report
from mailpulse.sources.schemas import FEED_KINDS
from support import data_dir, normalized


def test_fact_keys_exist_in_the_written_dimensions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "facts")
    inputs = jobs.JobInputs.from_folder(data_dir("odd"))
    for _ in range(2):  # the second run replaces the first
        facts = jobs.write_event_facts(spark, inputs, root)
    feeds = inputs.read_feeds(spark)
    assert facts.count() == sum(f.count() for f in feeds.values())
    for key, folder, header, position in (
        ("marketing_key", "team_dimension", True, 0), ("device_key", "device_dimension", False, 0),
        ("user", "geography_dimension", False, 0), ("user_details_key", "identity_dimension", False, 0),
    ):
        written = read_report(spark, os.path.join(root, folder), header=header)
        known = {str(r[position]) for r in written.collect()}
        used = {str(r[0]) for r in facts.where(F.col(key).isNotNull()).select(key).distinct().collect()}
        assert used and used <= known, key
    for kind in FEED_KINDS:
        sums = facts.where((F.col("feed") == kind) & F.col("campaign_result_key").isNotNull()).groupBy("campaign_result_key")
        totals = {r[0]: r[1] for r in sums.agg(F.sum("event_status")).collect()}
        rates = {r.campaign_result_key: r[-1] for r in metrics.feed_rate(feeds[kind], kind).collect()}
        rates.pop(None, None)
        assert rates == totals


def test_erased_copies(spark, scratch_dir):
    source, output = data_dir("sf0.01"), os.path.join(scratch_dir, "erased")
    report = jobs.erase_inactive_contacts(spark, source, output, max_inactive_days=200)
    assert sum(r.rows_removed for r in report.collect()) > 0 and sum(r.rows_anonymized for r in report.collect()) > 0
    before, after = Tables(spark, source), Tables(spark, output)
    inactive = {r[0] for r in before.users().groupBy("user_id").agg(F.min("user_last_activity").alias("d")).where("d > 200").collect()}
    for rows in (after.users(), after.planned_sends(), *after.feeds().values()):
        assert not inactive & {r[0] for r in rows.select("user_id").distinct().collect()}
    for kind, stored in before.feeds().items():
        gone = F.col("user_id").isin(list(inactive))
        expected = stored.withColumns({c: F.when(~F.coalesce(gone, F.lit(False)), F.col(c)) for c in ("user_id", "user_name")})
        assert normalized(after.feed(kind).collect()) == normalized(expected.collect())
    scorecards = [metrics.campaign_scorecard(before.campaigns(), t.feeds()).collect() for t in (before, after)]
    assert normalized(scorecards[0]) == normalized(scorecards[1])
    again = jobs.erase_inactive_contacts(spark, output, os.path.join(scratch_dir, "erased-again"), max_inactive_days=200)
    assert all(r.rows_removed == r.rows_anonymized == 0 for r in again.collect())
