"""Erase contacts from the tables while every campaign keeps its results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inactive_contacts(users: DataFrame, max_inactive_days: int = 365) -> DataFrame:
    """user_id of every contact whose latest activity, over all its versions, is more than ``max_inactive_days`` ago.

    Contacts without any stored activity are not counted as inactive.
    """
    latest = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("user_last_activity").alias("_days"))
    return latest.where(F.col("_days") > max_inactive_days).select("user_id")


def without_contacts(rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """The rows of all other contacts, and those that name none."""
    return rows.join(contacts, "user_id", "left_anti").select(*rows.columns)


def anonymized(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """All events, with the id and name of the given contacts set to NULL."""
    flagged = events.join(contacts.withColumn("_erased", F.lit(True)), "user_id", "left")
    kept = F.col("_erased").isNull()
    return flagged.withColumns({c: F.when(kept, F.col(c)) for c in ("user_id", "user_name")}).select(*events.columns)
