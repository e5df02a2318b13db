"""The command-line entry runs the jobs into the given folder."""

from __future__ import annotations

import os
import tempfile

from support import data_dir
from mailpulse.__main__ import main


def test_reporting_run_from_the_command_line(spark, scratch_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch_dir), "reports")
    assert main(["reporting-run", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"scorecard", "audience_report", "geography_dimension", "device_dimension",
                            "identity_dimension", "keyed_users", "team_dimension"}
    assert sorted(os.listdir(out)) == ["audience_report", "dimensions", "scorecard", "team_dimension"]


def test_scorecard_then_audience_from_the_command_line(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch_dir)
    assert main(["scorecard", "--tables", data_dir("sf0.001"), "--out", os.path.join(root, "scorecard"), "--single-file"]) == 0
    assert main(["audience", "--tables", data_dir("sf0.001"), "--out", os.path.join(root, "audience")]) == 0
    assert os.path.exists(os.path.join(root, "audience", "_SUCCESS"))


def test_stream_commands_resume_from_their_folder(spark, scratch_dir, capsys):
    state = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch_dir), "hourly")
    assert main(["stream-hourly-opens", "--tables", data_dir("sf0.001"), "--out", state]) == 0
    first = capsys.readouterr().out
    assert main(["stream-hourly-opens", "--tables", data_dir("sf0.001"), "--out", state]) == 0
    assert capsys.readouterr().out == first
    assert os.path.isdir(os.path.join(state, "checkpoint"))


def test_audience_pivot_values_from_the_command_line(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch_dir)
    assert main(["scorecard", "--tables", data_dir("odd"), "--out", os.path.join(root, "scorecard")]) == 0
    out = os.path.join(root, "audience")
    assert main(["audience", "--tables", data_dir("odd"), "--out", out, "--devices", "desktop,mobile",
                 "--states", "Ohio,Texas,New_York"]) == 0
    header = spark.read.option("header", "true").csv(out).columns
    assert header == ["course_campaign_name", "campaign_agenda", "campaign_category", "digital_marketing_team",
                      "marketing_product", "desktop", "mobile", "campaign_id", "Ohio", "Texas", "New_York"]
