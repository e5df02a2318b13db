"""Batch jobs: written folders, returned rows, reruns and CSV input."""

from __future__ import annotations

import glob
import os
import tempfile

from support import assert_same_rows, data_dir, duckdb_rows, normalized
from mailpulse.plans import jobs, reports
from mailpulse.plans.sql import reference_sql
from mailpulse.sources.files import inferred_types, read_report, write_report
from mailpulse.sources.schemas import CAMPAIGN_SCHEMA, SCORECARD_SCHEMA

ODD = "odd"


def _fresh(scratch_dir, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch_dir)


def _csv_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.append(fh.read().splitlines())
    return lines


def test_scorecard_job_writes_and_returns_the_scorecard(spark, scratch_dir):
    tables = data_dir(ODD)
    out = os.path.join(_fresh(scratch_dir, "scorecard"), "report")
    inputs = jobs.JobInputs.from_folder(tables)
    returned = jobs.scorecard_job(spark, inputs, out)
    assert_same_rows(returned, tables, reference_sql("campaign_scorecard"))
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    for lines in _csv_lines(out):
        assert lines[0].split(",")[0] == "campaign_actual_sent_percent"
    written = read_report(spark, out, SCORECARD_SCHEMA)
    assert written.count() == returned.count()
    # a rerun replaces the folder rather than adding to it
    jobs.scorecard_job(spark, inputs, out, single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert read_report(spark, out, SCORECARD_SCHEMA).count() == returned.count()


def test_audience_job_reads_the_written_scorecard(spark, scratch_dir):
    tables = data_dir(ODD)
    root = _fresh(scratch_dir, "audience")
    inputs = jobs.JobInputs.from_folder(tables)
    jobs.scorecard_job(spark, inputs, os.path.join(root, "scorecard"))
    got = jobs.audience_report_job(spark, os.path.join(root, "scorecard"), inputs, os.path.join(root, "audience"))
    report = reports.audience_report(spark, tables)
    cols, expected = report.columns, [tuple(r) for r in report.collect()]

    def clean(v):
        if isinstance(v, str):
            v = v.strip(" \t\n\r\f\v")
            return v or None
        return v

    assert got.columns == cols
    assert normalized([tuple(clean(v) for v in r) for r in expected]) == normalized(got.collect())
    assert read_report(spark, os.path.join(root, "audience"), got.schema).count() == got.count()


def test_audience_job_refuses_a_missing_scorecard(spark, scratch_dir):
    inputs = jobs.JobInputs.from_folder(data_dir(ODD))
    root = _fresh(scratch_dir, "missing")
    try:
        jobs.audience_report_job(spark, os.path.join(root, "nothing"), inputs, os.path.join(root, "out"))
    except FileNotFoundError:
        return
    raise AssertionError("expected the missing scorecard to be reported")


def test_user_dimensions_job_writes_four_headerless_outputs(spark, scratch_dir):
    tables = data_dir(ODD)
    root = _fresh(scratch_dir, "dims")
    keyed = jobs.user_dimensions_job(spark, jobs.JobInputs.from_folder(tables), root)
    assert_same_rows(keyed, tables, reference_sql("keyed_users"))
    for name in ("geography_dimension", "device_dimension", "identity_dimension", "keyed_users"):
        folder = os.path.join(root, name)
        assert os.path.exists(os.path.join(folder, "_SUCCESS"))
        expected = getattr(reports, name)(spark, tables).count()
        assert spark.read.option("multiLine", "true").csv(folder).count() == expected
    first_geo_line = _csv_lines(os.path.join(root, "geography_dimension"))[0][0]
    assert not first_geo_line.startswith("user,")


def test_row_cap_starts_new_files(spark, scratch_dir):
    out = os.path.join(_fresh(scratch_dir, "cap"), "rows")
    write_report(spark.range(45_000).coalesce(1), out, header=False, max_records_per_file=20_000)
    sizes = sorted(len(lines) for lines in _csv_lines(out))
    assert sizes == [5_000, 20_000, 20_000]


def test_large_reports_are_read_back_by_several_tasks(spark, scratch_dir):
    """A file with line breaks in its text is read by one task, so no file may hold all that a task wrote."""
    out = os.path.join(_fresh(scratch_dir, "large"), "rows")
    rows = spark.range(0, 500_000, 1, 1)
    write_report(rows, out)
    assert sorted(len(lines) - 1 for lines in _csv_lines(out)) == [100_000, 200_000, 200_000]
    assert read_report(spark, out, rows.schema).distinct().count() == 500_000
    write_report(rows, out, single_file=True)
    assert [len(lines) - 1 for lines in _csv_lines(out)] == [500_000]


def test_types_are_inferred_from_several_files(spark, scratch_dir):
    out = os.path.join(_fresh(scratch_dir, "types"), "rows")
    rows = inferred_types(spark.range(0, 250_000, 1, 1), out).collect()
    assert [(r.column_name, r.inferred_type, r.filled_values) for r in rows] == [("id", "int", 250_000)]
    assert sorted(len(lines) - 1 for lines in _csv_lines(out)) == [50_000, 200_000]


def test_reporting_run_counts_every_output(spark, scratch_dir):
    tables = data_dir(ODD)
    root = _fresh(scratch_dir, "run")
    inputs = jobs.JobInputs.from_folder(tables)
    first = {r.output: r.row_count for r in jobs.reporting_run(spark, inputs, root).collect()}
    expected = {
        "scorecard": reports.campaign_scorecard(spark, tables).count(),
        "audience_report": reports.audience_report(spark, tables).count(),
        "geography_dimension": reports.geography_dimension(spark, tables).count(),
        "device_dimension": reports.device_dimension(spark, tables).count(),
        "identity_dimension": reports.identity_dimension(spark, tables).count(),
        "keyed_users": reports.keyed_users(spark, tables).count(),
        "team_dimension": reports.team_dimension(spark, tables).count(),
    }
    assert first == expected
    # started again over the same folders, the run ends with the same outputs
    again = {r.output: r.row_count for r in jobs.reporting_run(spark, inputs, root).collect()}
    assert again == expected


def test_feed_validation_puts_every_row_in_one_table(spark, scratch_dir):
    tables = data_dir(ODD)
    out = os.path.join(_fresh(scratch_dir, "validation"), "feeds")
    counts = jobs.feed_ingest_validation(spark, jobs.JobInputs.from_folder(tables), out)
    _, expected = duckdb_rows(tables, """
        SELECT feed, CASE WHEN campaign_id IS NULL OR course_campaign_name IS NULL THEN 'missing_campaign'
                          WHEN user_id IS NULL THEN 'missing_user'
                          WHEN event_status IS NULL OR event_status NOT IN (0, 1) THEN 'bad_status'
                          ELSE 'ok' END AS reason, count(*) AS rows
        FROM (SELECT 'sent' AS feed, * FROM email_sent_events UNION ALL SELECT 'open', * FROM email_open_events
              UNION ALL SELECT 'click', * FROM email_click_events
              UNION ALL SELECT 'unsubscribe', * FROM email_unsubscribe_events) AS f
        GROUP BY 1, 2""")
    assert normalized(counts.collect()) == normalized(expected)
    clean = spark.read.parquet(os.path.join(out, "disposition=clean"))
    quarantine = spark.read.parquet(os.path.join(out, "disposition=quarantine"))
    assert clean.where("reason <> 'ok'").count() == 0
    assert quarantine.where("reason = 'ok'").count() == 0
    assert clean.count() + quarantine.count() == sum(r[2] for r in expected)


def test_deduplicated_feeds_are_written_by_feed_and_day(spark, scratch_dir):
    tables = data_dir(ODD)
    out = os.path.join(_fresh(scratch_dir, "dedup"), "feeds")
    rows = jobs.write_deduplicated_feeds(spark, jobs.JobInputs.from_folder(tables), out)
    assert_same_rows(rows, tables, reference_sql("deduplicated_feeds"))
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "feed=*"))) == [
        "feed=click", "feed=open", "feed=sent", "feed=unsubscribe"]
    assert glob.glob(os.path.join(out, "feed=open", "event_date=*"))
    assert spark.read.parquet(out).count() == rows.count()


def test_csv_input_binds_by_position_and_nulls_bad_fields(spark, scratch_dir):
    folder = _fresh(scratch_dir, "csvin")
    path = os.path.join(folder, "campaign_details.csv")
    # made-up catalogue rows: a text target, a short row and a row with an extra field
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,name,agenda,category,s,o,c,u,team,start,end,product\n")
        fh.write("1,A,x,Webinar,abc,50,50,50,NA_SEA_GROWTH,2025-01-01,2025-01-31,P\n")
        fh.write("2,B,x,Webinar,90\n")
        fh.write("3,C,x,Webinar,90,50,50,50,NA_SEA_GROWTH,2025-01-01,2025-01-31,P,extra\n")
    rows = {r.campaign_id: r for r in jobs.read_table(spark, path, CAMPAIGN_SCHEMA, "csv").collect()}
    assert rows[1].campaign_agenda_sent is None and rows[1].campaign_agenda_open == 50
    assert rows[2].campaign_agenda_sent == 90 and rows[2].marketing_product is None
    assert rows[3].marketing_product == "P"


def test_rerun_after_a_stop_replaces_partial_output(spark, scratch_dir):
    tables = data_dir(ODD)
    out = os.path.join(_fresh(scratch_dir, "stopped"), "report")
    os.makedirs(out)
    # what a run stopped half-way leaves: a part file and no completion marker
    with open(os.path.join(out, "part-00000-stale.csv"), "w", encoding="utf-8") as fh:
        fh.write("campaign_actual_sent_percent\n1\n")
    returned = jobs.scorecard_job(spark, jobs.JobInputs.from_folder(tables), out)
    assert not os.path.exists(os.path.join(out, "part-00000-stale.csv"))
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert read_report(spark, out, SCORECARD_SCHEMA).count() == returned.count()


def test_parquet_input_converts_or_nulls_mismatched_columns(spark, scratch_dir):
    path = os.path.join(_fresh(scratch_dir, "pqin"), "campaign_details.parquet")
    # made-up catalogue rows stored with a text target and without the product column
    spark.createDataFrame(
        [(1, "A", "90"), (2, "B", "ninety")], "campaign_id int, course_campaign_name string, campaign_agenda_sent string"
    ).write.parquet(path)
    rows = {r.campaign_id: r for r in jobs.read_table(spark, path, CAMPAIGN_SCHEMA, "parquet").collect()}
    assert rows[1].campaign_agenda_sent == 90 and rows[2].campaign_agenda_sent is None
    assert rows[1].marketing_product is None
    assert jobs.read_table(spark, path, CAMPAIGN_SCHEMA, "parquet").columns == CAMPAIGN_SCHEMA.fieldNames()


def test_a_folder_of_other_files_is_never_overwritten(spark, scratch_dir):
    out = _fresh(scratch_dir, "notareport")
    # a made-up file that a report write must not remove
    with open(os.path.join(out, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("keep me\n")
    try:
        jobs.scorecard_job(spark, jobs.JobInputs.from_folder(data_dir(ODD)), out)
    except FileExistsError:
        assert os.path.exists(os.path.join(out, "notes.txt"))
        return
    raise AssertionError("expected the folder to be refused")
