"""Run the reporting jobs from the command line.

    python -m mailpulse reporting-run --tables /data/exports --out /data/reports
    python -m mailpulse stream-scorecard --tables /data/exports --out /data/state/scorecard

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or
``spark-defaults.conf`` give it.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from mailpulse.plans import jobs
from mailpulse.sources.tables import Tables
from mailpulse.streaming import reports as stream_reports
from mailpulse.streaming import alerts, sessions, upsert
from mailpulse.streaming.feeds import stream_feeds

BATCH_COMMANDS = ("scorecard", "audience", "user-dimensions", "team-dimension", "reporting-run", "validate", "deduplicate")
STREAM_COMMANDS = ("stream-scorecard", "stream-hourly-opens", "stream-spikes", "stream-dedup", "stream-sessions", "stream-unopened", "upsert-tallies")
COMMANDS = BATCH_COMMANDS + STREAM_COMMANDS


def run_stream(spark: SparkSession, command: str, tables: str, state: str, files_per_trigger: int):
    """Process all new feed files of ``tables``, keeping progress and results under ``state``."""
    if command == "upsert-tallies":
        return upsert.incremental_scorecard_upsert(spark, Tables(spark, tables).feeds(), state)
    feeds = stream_feeds(spark, tables, max_files_per_trigger=files_per_trigger)
    if command == "stream-scorecard":
        return stream_reports.streaming_scorecard(spark, Tables(spark, tables).campaigns(), feeds, state)
    if command == "stream-hourly-opens":
        return stream_reports.streaming_hourly_opens(spark, feeds["open"], state)
    if command == "stream-spikes":
        return stream_reports.streaming_unsubscribe_spikes(spark, feeds["unsubscribe"], state)
    if command == "stream-unopened":
        return alerts.streaming_unopened_mail_alerts(spark, feeds, state)
    if command == "stream-dedup":
        return stream_reports.streaming_feed_dedup(spark, feeds, state)
    return sessions.streaming_session_engagement(spark, {k: feeds[k] for k in ("open", "click")}, state)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailpulse", description="E-mail campaign reporting jobs on Spark")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--tables", required=True, help="folder with <table>.<format> for every table")
    parser.add_argument("--out", required=True, help="output folder (replaced on every run; kept and resumed for streams)")
    parser.add_argument("--files-per-trigger", type=int, default=1000, help="new files per micro-batch, for streams")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="input format")
    parser.add_argument("--scorecard", help="written scorecard report, for the audience job")
    parser.add_argument("--single-file", action="store_true", help="write one CSV file per report")
    parser.add_argument("--devices", help="comma-separated device pivot values for the audience job")
    parser.add_argument("--states", help="comma-separated state labels (spaces as underscores) for the audience job")
    parser.add_argument("--full-key", action="store_true", help="one keyed row per user row, for large contact exports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"mailpulse {args.command}").getOrCreate()
    if args.command in STREAM_COMMANDS:
        result = run_stream(spark, args.command, args.tables, args.out, args.files_per_trigger)
        print(f"{args.command}: {result.count()} rows after processing everything available")
        return 0
    inputs = jobs.JobInputs.from_folder(args.tables, fmt=args.format)
    if args.command == "scorecard":
        result = jobs.scorecard_job(spark, inputs, args.out, single_file=args.single_file)
    elif args.command == "audience":
        scorecard = args.scorecard or os.path.join(os.path.dirname(args.out.rstrip("/")), "scorecard")
        pivots = {}
        if args.devices:
            pivots["devices"] = tuple(v for v in args.devices.split(",") if v)
        if args.states:
            pivots["states"] = tuple(v for v in args.states.split(",") if v)
        result = jobs.audience_report_job(spark, scorecard, inputs, args.out, single_file=args.single_file, **pivots)
    elif args.command == "user-dimensions":
        result = jobs.user_dimensions_job(spark, inputs, args.out, args.full_key)
    elif args.command == "team-dimension":
        result = jobs.team_dimension_job(spark, inputs, args.out)
    elif args.command == "reporting-run":
        result = jobs.reporting_run(spark, inputs, args.out, args.full_key)
        for row in result.collect():
            print(f"{row.output}\t{row.row_count}")
        return 0
    elif args.command == "validate":
        result = jobs.feed_ingest_validation(spark, inputs, args.out)
    else:
        result = jobs.write_deduplicated_feeds(spark, inputs, args.out)
    print(f"{args.command}: {result.count()} rows written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
