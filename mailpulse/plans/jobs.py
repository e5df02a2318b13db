"""Batch jobs: read the exports, compute a report, write it as a report folder.

Each job reads its inputs with their declared schemas, computes its result
once into a checkpoint in the shared folder (so the rows written and the
rows returned are the same rows, and a lost executor only costs the tasks it
ran), writes the report in overwrite mode and returns the result. Running a
job again, also after it stopped half-way, replaces its output whole.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.functions.expressions import strip_white_space, utc_date
from mailpulse.operators import audience as aud
from mailpulse.operators import dimensions as dims
from mailpulse.operators import erasure, facts, journeys, mailing, metrics, pseudonyms, quality
from mailpulse.sources.storage import is_file
from mailpulse.sources.tables import read_parquet, table_path
from mailpulse.sources.workspace import shared_folder
from mailpulse.sources.files import check_replaceable, read_report, read_table, write_report
from mailpulse.sources.schemas import (
    CAMPAIGN_SCHEMA,
    CAMPAIGN_TABLE,
    EVENT_SCHEMA,
    FEED_KINDS,
    FEED_TABLES,
    PLANNED_SEND_TABLE,
    SCORECARD_SCHEMA,
    USER_SCHEMA,
    USER_TABLE,
)

GEOGRAPHY_ROWS_PER_FILE = 20_000


@dataclass
class JobInputs:
    """Where the catalogue, contact export and four feeds are, and their format."""

    campaigns: str
    users: str
    feeds: dict[str, str] = field(default_factory=dict)
    fmt: str = "parquet"

    @classmethod
    def from_folder(cls, folder: str, fmt: str = "parquet") -> "JobInputs":
        """The usual layout: ``<folder>/<table>.<fmt>`` for every table."""
        def path(name: str) -> str:
            return os.path.join(folder, f"{name}.{fmt}")

        return cls(
            campaigns=path(CAMPAIGN_TABLE),
            users=path(USER_TABLE),
            feeds={kind: path(FEED_TABLES[kind]) for kind in FEED_KINDS},
            fmt=fmt,
        )

    def read_campaigns(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.campaigns, CAMPAIGN_SCHEMA, self.fmt)

    def read_users(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.users, USER_SCHEMA, self.fmt)

    def read_feed(self, spark: SparkSession, kind: str) -> DataFrame:
        return read_table(spark, self.feeds[kind], EVENT_SCHEMA, self.fmt)

    def read_feeds(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {kind: self.read_feed(spark, kind) for kind in FEED_KINDS}


def _materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def scorecard_job(spark: SparkSession, inputs: JobInputs, output: str, single_file: bool = False) -> DataFrame:
    """Write the campaign scorecard to ``output`` as CSV with a header; return its rows."""
    scorecard = _materialize(metrics.campaign_scorecard(inputs.read_campaigns(spark), inputs.read_feeds(spark)))
    write_report(scorecard, output, header=True, single_file=single_file)
    return scorecard


def read_written_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """A scorecard report read back: types from the declared schema, text trimmed, empty text as NULL."""
    df = read_report(spark, path, SCORECARD_SCHEMA, header=True)
    cleaned = []
    for f in SCORECARD_SCHEMA.fields:
        if f.dataType.typeName() == "string":
            t = strip_white_space(f.name)
            cleaned.append(F.when(t != F.lit(""), t).alias(f.name))
        else:
            cleaned.append(F.col(f.name))
    return df.select(*cleaned)


def audience_report_job(
    spark: SparkSession,
    scorecard_report: str,
    inputs: JobInputs,
    output: str,
    devices=aud.DEVICE_PIVOT_VALUES,
    states=aud.STATE_PIVOT_VALUES,
    single_file: bool = False,
) -> DataFrame:
    """Build the audience report from a written scorecard, the open feed and users."""
    if not _is_complete(spark, scorecard_report):
        raise FileNotFoundError(f"no complete scorecard report at {scorecard_report}")
    scorecard = read_written_scorecard(spark, scorecard_report)
    report = aud.audience_report(
        scorecard, inputs.read_feed(spark, "open"), inputs.read_users(spark), devices, states, campaign_rows=scorecard.count()
    )
    report = _materialize(report)
    write_report(report, output, header=True, single_file=single_file)
    return report


def _write_user_dimensions(users: DataFrame, output_root: str) -> None:
    write_report(
        dims.geography_dimension(users),
        os.path.join(output_root, "geography_dimension"),
        header=False,
        max_records_per_file=GEOGRAPHY_ROWS_PER_FILE,
    )
    write_report(dims.device_dimension(users), os.path.join(output_root, "device_dimension"), header=False)
    write_report(dims.identity_dimension(users), os.path.join(output_root, "identity_dimension"), header=False)


def user_dimensions_job(spark: SparkSession, inputs: JobInputs, output_root: str, full_key: bool = False) -> DataFrame:
    """Write geography, device and identity dimensions and keyed users, headerless.

    By default users are looked up by state and by name, so n users of one name
    give n x n rows. ``full_key`` looks them up by all attributes and gives one row
    per user row, which is the choice for large exports.

    All four come from one snapshot of the contact export taken at the start,
    so they agree with each other even if the export changes meanwhile.
    """
    users = _materialize(inputs.read_users(spark))
    _write_user_dimensions(users, output_root)
    keyed = dims.keyed_users_full_key(users) if full_key else dims.keyed_users(users)
    write_report(keyed, os.path.join(output_root, "keyed_users"), header=False)
    return keyed


def team_dimension_job(spark: SparkSession, inputs: JobInputs, output: str | None = None) -> DataFrame:
    """The numbered team dimension; written with a header when ``output`` is given."""
    teams = dims.team_dimension(inputs.read_campaigns(spark))
    if output is None:
        return teams
    teams = _materialize(teams)
    write_report(teams, output, header=True)
    return teams


REPORTING_OUTPUTS = (
    ("scorecard", "scorecard", True),
    ("audience_report", "audience_report", True),
    ("geography_dimension", "dimensions/geography_dimension", False),
    ("device_dimension", "dimensions/device_dimension", False),
    ("identity_dimension", "dimensions/identity_dimension", False),
    ("keyed_users", "dimensions/keyed_users", False),
    ("team_dimension", "team_dimension", True),
)
"""Each output of a reporting run: name, folder under the run root, header line."""


def _is_complete(spark: SparkSession, path: str) -> bool:
    """True if the folder holds the marker a finished write leaves behind."""
    return is_file(spark, os.path.join(path, "_SUCCESS"))


def reporting_run(spark: SparkSession, inputs: JobInputs, output_root: str, full_key: bool = False) -> DataFrame:
    """Run the four jobs in dependency order and count the rows of every output.

    The audience report reads the scorecard only after it has been written.
    Every job overwrites its own folders, so a run started again after a stop
    ends with the same outputs. ``full_key`` is that of the user dimensions. The returned counts are read from the written
    folders, one small scan each.
    """
    scorecard_job(spark, inputs, os.path.join(output_root, "scorecard"))
    audience_report_job(spark, os.path.join(output_root, "scorecard"), inputs, os.path.join(output_root, "audience_report"))
    user_dimensions_job(spark, inputs, os.path.join(output_root, "dimensions"), full_key)
    team_dimension_job(spark, inputs, os.path.join(output_root, "team_dimension"))
    counts = [
        spark.read.options(header=str(header).lower(), multiLine="true")
        .csv(os.path.join(output_root, folder))
        .groupBy()
        .count()
        .select(F.lit(name).alias("output"), F.col("count").alias("row_count"))
        for name, folder, header in REPORTING_OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def feed_ingest_validation(spark: SparkSession, inputs: JobInputs, output: str) -> DataFrame:
    """Split the raw feeds into a clean table and a quarantine table in one pass.

    Both tables are partitions of one Parquet write (``disposition=clean`` and
    ``disposition=quarantine``), each row carrying its feed and reason, so
    every input row lands in exactly one of them. Returns rows per (feed,
    reason), counted from what was written.
    """
    classified = quality.classify_feed_rows(inputs.read_feeds(spark)).withColumn(
        "disposition", F.when(F.col("reason") == F.lit("ok"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    check_replaceable(spark, output)
    classified.write.mode("overwrite").partitionBy("disposition").parquet(output)
    written = spark.read.parquet(output)
    return written.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))


def write_deduplicated_feeds(spark: SparkSession, inputs: JobInputs, output: str) -> DataFrame:
    """Write the de-duplicated feeds as Parquet partitioned by feed and UTC event date.

    A rebalance by the partition columns lets adaptive execution split a busy
    day over several writer tasks and merge quiet days, instead of one task
    per (feed, day) however large. Returns the rows as written.
    """
    rows = quality.deduplicated_feeds(inputs.read_feeds(spark))
    dated = rows.withColumn("event_date", utc_date("event_ts"))
    check_replaceable(spark, output)
    dated.hint("rebalance", "feed", "event_date").write.mode("overwrite").partitionBy("feed", "event_date").parquet(output)
    return spark.read.schema(dated.schema).parquet(output).select(*rows.columns)


def reconcile_planned_sends(planned: DataFrame, sent: DataFrame, output: str) -> DataFrame:
    """Write the planned sends that were never attempted, for sending them again; return the counts per campaign."""
    outcomes = _materialize(journeys.planned_send_outcomes(planned, sent))
    open_plans = outcomes.where(F.col("planned_at").isNotNull() & (F.col("attempts") == 0))
    write_report(open_plans.select("campaign_id", "user_id", "planned_at"), output)
    return journeys.planned_send_reconciliation(outcomes)


def write_mailing_list(users: DataFrame, sent: DataFrame, unsubscribes: DataFrame, output: str, **rules) -> DataFrame:
    """Write the addresses to mail next, in place of the previous list; return all addresses with their decisions."""
    decided = _materialize(mailing.mailing_list(users, sent, unsubscribes, **rules))
    write_report(decided.where(F.col("decision") == "mail").select("email", "user_id"), output)
    return decided


def export_pseudonymized_feeds(feeds: dict[str, DataFrame], secret: str, output: str) -> DataFrame:
    """Write the feeds without contact ids and names, in place of the previous export; return what was written."""
    rows = pseudonyms.pseudonymized_feeds(feeds, secret)
    spark = rows.sparkSession
    check_replaceable(spark, output)
    rows.write.mode("overwrite").parquet(output)
    return spark.read.schema(rows.schema).parquet(output)


def write_event_facts(spark: SparkSession, inputs: JobInputs, output_root: str) -> DataFrame:
    """Write the event fact table and the four dimensions its keys point to; return the facts as written.

    Facts and dimensions come from one snapshot of the catalogue's teams and of
    the contact export, so every key is found in its dimension.
    """
    users = _materialize(inputs.read_users(spark))
    campaigns = _materialize(inputs.read_campaigns(spark).select("digital_marketing_team"))
    _write_user_dimensions(users, output_root)
    write_report(dims.team_dimension(campaigns), os.path.join(output_root, "team_dimension"))
    rows = facts.event_facts(inputs.read_feeds(spark), campaigns, users)
    output = os.path.join(output_root, "event_facts")
    check_replaceable(spark, output)
    rows.write.mode("overwrite").parquet(output)
    return spark.read.schema(rows.schema).parquet(output)


def erase_inactive_contacts(spark: SparkSession, tables_dir: str, output: str, max_inactive_days: int = 365) -> DataFrame:
    """Write copies of the contact, planned send and feed tables to the folder ``output``, without inactive contacts.

    Contacts and planned sends lose their rows; events stay, with the contact's id
    and name set to NULL, so that campaigns keep their results. The contacts to
    erase are found once, before any copy is written, and every run replaces all
    copies. Returns per table its rows, those removed and those anonymized.
    """
    erased = _materialize(erasure.inactive_contacts(read_parquet(spark, table_path(tables_dir, USER_TABLE)), max_inactive_days))
    clean = dict.fromkeys((USER_TABLE, PLANNED_SEND_TABLE), erasure.without_contacts)
    clean |= dict.fromkeys(FEED_TABLES.values(), erasure.anonymized)
    totals = F.count(F.lit(1)).alias("rows"), F.count("user_id").alias("named")
    counts = []
    for name, change in clean.items():
        stored, target = read_parquet(spark, table_path(tables_dir, name)), table_path(output, name)
        check_replaceable(spark, target)
        change(stored, erased).write.mode("overwrite").parquet(target)
        before, after = stored.agg(*totals).first(), spark.read.schema(stored.schema).parquet(target).agg(*totals).first()
        removed = before.rows - after.rows
        counts.append((name, before.rows, removed, before.named - after.named - removed))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_anonymized bigint")
