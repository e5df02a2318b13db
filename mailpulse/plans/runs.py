"""The batch jobs and stream runs as functions of (spark, tables_dir).

Each run reads the Parquet tables of ``tables_dir`` and writes into its own
folder under the session's shared folder (``spark.checkpoint.dir``), the same
folder for the same ``tables_dir`` every time, so a rerun replaces what an
earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.functions.expressions import utc_date
from mailpulse.operators import history, metrics, reach
from mailpulse.plans import jobs
from mailpulse.sources.files import inferred_types
from mailpulse.sources.workspace import job_folder
from mailpulse.sources.tables import Tables, tag_feeds
from mailpulse.streaming import reports as stream_reports
from mailpulse.streaming import alerts, sessions, upsert
from mailpulse.streaming.feeds import stream_feeds


def scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    return jobs.scorecard_job(spark, inputs, job_folder(spark, "scorecard", tables_dir))


def audience_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    scorecard = job_folder(spark, "scorecard", tables_dir)
    jobs.scorecard_job(spark, inputs, scorecard)
    return jobs.audience_report_job(spark, scorecard, inputs, job_folder(spark, "audience_report", tables_dir))


def user_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    return jobs.user_dimensions_job(spark, inputs, job_folder(spark, "dimensions", tables_dir))


def team_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    return jobs.team_dimension_job(spark, inputs, job_folder(spark, "team_dimension", tables_dir))


def reporting_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    return jobs.reporting_run(spark, inputs, job_folder(spark, "reporting_run", tables_dir))


def feed_ingest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    return jobs.feed_ingest_validation(spark, inputs, job_folder(spark, "validated_feeds", tables_dir))


def deduplicated_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = jobs.JobInputs.from_folder(tables_dir)
    return jobs.write_deduplicated_feeds(spark, inputs, job_folder(spark, "deduplicated_feeds", tables_dir))


def planned_send_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return jobs.reconcile_planned_sends(t.planned_sends(), t.feed("sent"), job_folder(spark, "sends_to_repeat", tables_dir))


def mailing_list_build(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = job_folder(spark, "mailing_list", tables_dir)
    return jobs.write_mailing_list(t.users(), t.feed("sent"), t.feed("unsubscribe"), folder, as_of=as_of)


def team_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the teams of all catalogue exports, going on from the keys that earlier runs stored."""
    exports = Tables(spark, tables_dir).campaign_exports()
    return history.update_team_dimension(spark, exports, job_folder(spark, "team_keys", tables_dir))


def pseudonymized_feed_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Export the feeds for outside analysts; without a ``secret``, a random one makes this export's tokens its own."""
    folder = job_folder(spark, "pseudonymized_feeds", tables_dir)
    return jobs.export_pseudonymized_feeds(Tables(spark, tables_dir).feeds(), secret or secrets.token_hex(32), folder)


def event_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table of all events with its four dimensions."""
    return jobs.write_event_facts(spark, jobs.JobInputs.from_folder(tables_dir), job_folder(spark, "event_facts", tables_dir))


def inactive_contact_erasure(spark: SparkSession, tables_dir: str, max_inactive_days: int = 365) -> DataFrame:
    """Write copies of the tables without contacts who were inactive for over a year."""
    return jobs.erase_inactive_contacts(spark, tables_dir, job_folder(spark, "erased_copies", tables_dir), max_inactive_days)


def inferred_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The types that the audience job's inputs have when they are read back from text without a declared schema."""
    t = Tables(spark, tables_dir)
    inputs = {
        "scorecard": metrics.campaign_scorecard(t.campaigns(), t.feeds()),
        "email_open_events": t.feed("open"),
        "user_details": t.users(),
    }
    folder = job_folder(spark, "inferred_types", tables_dir)
    found = [
        inferred_types(df, os.path.join(folder, name)).select(F.lit(name).alias("source"), "*") for name, df in inputs.items()
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])


def campaign_mix_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily reach summaries, and compare each campaign's monthly reach with that of the busiest campaign."""
    summaries = reach.store_daily_reach(Tables(spark, tables_dir).feed("sent"), job_folder(spark, "daily_reach", tables_dir))
    return reach.monthly_reach_beside(summaries, reach.busiest_campaign(summaries))


def _stream_state(spark: SparkSession, name: str, tables_dir: str) -> str:
    return job_folder(spark, name, tables_dir)


def streaming_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = stream_feeds(spark, tables_dir)
    campaigns = Tables(spark, tables_dir).campaigns()
    return stream_reports.streaming_scorecard(spark, campaigns, feeds, _stream_state(spark, "streaming_scorecard", tables_dir))


def streaming_hourly_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    opens = stream_feeds(spark, tables_dir, ("open",))["open"]
    return stream_reports.streaming_hourly_opens(spark, opens, _stream_state(spark, "streaming_hourly_opens", tables_dir))


def streaming_unsubscribe_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    unsubscribes = stream_feeds(spark, tables_dir, ("unsubscribe",))["unsubscribe"]
    return stream_reports.streaming_unsubscribe_spikes(
        spark, unsubscribes, _stream_state(spark, "streaming_unsubscribe_spikes", tables_dir)
    )


def streaming_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = stream_feeds(spark, tables_dir)
    return stream_reports.streaming_feed_dedup(spark, feeds, _stream_state(spark, "streaming_feed_dedup", tables_dir))


def streaming_session_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = stream_feeds(spark, tables_dir, ("open", "click"))
    return sessions.streaming_session_engagement(
        spark, feeds, _stream_state(spark, "streaming_session_engagement", tables_dir)
    )


def streaming_unopened_mail_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = stream_feeds(spark, tables_dir, ("sent", "open"))
    return alerts.streaming_unopened_mail_alerts(
        spark, feeds, _stream_state(spark, "streaming_unopened_mail_alerts", tables_dir)
    )


def incremental_scorecard_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feeds' arrival days into the stored tally in three runs: the first
    third of the arrival period, the second, then the rest."""
    feeds = Tables(spark, tables_dir).feeds()
    day = utc_date("ingested_at")
    arrivals = tag_feeds(feeds, "ingested_at").agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    cutoffs = []
    if arrivals.first is not None:
        span = (arrivals.last - arrivals.first).days
        cutoffs = [arrivals.first + dt.timedelta(days=span // 3), arrivals.first + dt.timedelta(days=2 * span // 3)]
    return upsert.incremental_scorecard_upsert(
        spark, feeds, _stream_state(spark, "incremental_scorecard_upsert", tables_dir), cutoffs
    )
