"""Access to the campaign, user and event tables of one data folder.

A folder holds one Parquet dataset per table (``<name>.parquet``). Reads are
lazy: Catalyst prunes the columns and pushes the filters of whatever query is
built on top down into the Parquet scan, so loading a whole table here costs
nothing until an action runs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailpulse.sources.schemas import (
    CAMPAIGN_EXPORT_SCHEMA,
    CAMPAIGN_EXPORT_TABLE,
    CAMPAIGN_SCHEMA,
    CAMPAIGN_TABLE,
    EVENT_SCHEMA,
    FEED_KINDS,
    FEED_TABLES,
    PLANNED_SEND_SCHEMA,
    PLANNED_SEND_TABLE,
    USER_SCHEMA,
    USER_TABLE,
)
from mailpulse.sources.storage import exists


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, optionally bound to a declared schema.

    With a schema, the declared columns come out in declared order and type:
    a stored column of another type is converted with ``try_cast`` (a value
    that does not fit becomes NULL) and a missing column reads as NULL. Where
    the stored type already matches, the cast disappears from the plan, so
    column pruning and filter pushdown are unaffected.
    """
    df = spark.read.parquet(path)
    if schema is None:
        return df
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for f in schema.fields:
        if f.name not in stored:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] == f.dataType:
            columns.append(F.col(f.name))
        else:
            columns.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*columns)


class Tables:
    """The reporting tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def campaigns(self) -> DataFrame:
        return read_parquet(self.spark, table_path(self.tables_dir, CAMPAIGN_TABLE), CAMPAIGN_SCHEMA)

    def users(self) -> DataFrame:
        return read_parquet(self.spark, table_path(self.tables_dir, USER_TABLE), USER_SCHEMA)

    def feed(self, kind: str) -> DataFrame:
        return read_parquet(self.spark, table_path(self.tables_dir, FEED_TABLES[kind]), EVENT_SCHEMA)

    def feeds(self) -> dict[str, DataFrame]:
        return {kind: self.feed(kind) for kind in FEED_KINDS}

    def campaign_exports(self) -> DataFrame:
        """All exports of the catalogue so far, each with the time it was made."""
        return read_parquet(self.spark, table_path(self.tables_dir, CAMPAIGN_EXPORT_TABLE), CAMPAIGN_EXPORT_SCHEMA)

    def planned_sends(self) -> DataFrame:
        return read_parquet(self.spark, table_path(self.tables_dir, PLANNED_SEND_TABLE), PLANNED_SEND_SCHEMA)

    def register_views(self) -> list[str]:
        """Name every table as a temporary view (under its table name) for SQL queries.

        The catalogue exports and planned sends, which a folder may lack, are named where it has them.
        """
        views = {CAMPAIGN_TABLE: self.campaigns(), USER_TABLE: self.users()}
        views |= {FEED_TABLES[kind]: self.feed(kind) for kind in FEED_KINDS}
        for name, read in ((CAMPAIGN_EXPORT_TABLE, self.campaign_exports), (PLANNED_SEND_TABLE, self.planned_sends)):
            if exists(self.spark, table_path(self.tables_dir, name)):
                views[name] = read()
        for name, table in views.items():
            table.createOrReplaceTempView(name)
        return list(views)


def tag_feeds(feeds: dict[str, DataFrame], *columns: str | Column, tag: str = "feed") -> DataFrame:
    """Union the feeds into one frame, each row tagged with its feed kind.

    Only ``columns`` are kept, so every scan reads just what the caller needs.
    The tag comes from the table a row was read from, never from its
    ``event_type`` label.
    """
    parts = [
        df.select(F.lit(kind).alias(tag), *columns)
        for kind, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)
