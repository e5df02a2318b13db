"""The fact table of all mail events, with keys into the team, geography, device and identity dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import campaign_result_key, composite_key
from mailpulse.operators.dimensions import device_dimension
from mailpulse.operators.joins import broadcast_if, estimated_distinct
from mailpulse.operators.numbering import number_distinct
from mailpulse.sources.tables import tag_feeds

CONTACT_ORDER = ["user_last_activity", "user_device_type", "user_name", "user_country", "user_state"]


def current_contacts(users: DataFrame) -> DataFrame:
    """One row per user_id: the version with the latest activity, then the smallest values, NULL last."""
    ranked = [c for name in CONTACT_ORDER for c in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))]
    best = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(F.struct(*ranked)).alias("_best"))
    return best.select("user_id", *(F.col(f"_best.{name}") for name in CONTACT_ORDER))


def event_facts(feeds: dict[str, DataFrame], campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Every row of the feeds, repeats included, with its dimension keys in place of names and attributes.

    A key is NULL where the dimension lacks the value. Teams are compared as
    stored, NULL being a value; events of unknown contacts keep their user_id.
    """
    events = tag_feeds(
        feeds, "campaign_id", "user_id", campaign_result_key().alias("campaign_result_key"), "digital_marketing_team",
        "event_status", "user_response_time", "event_ts", "ingested_at",
    )
    devices = device_dimension(users).select(F.col("device_type").alias("_device"), "device_key")
    devices = broadcast_if(devices, estimated_distinct(users, {"device": ["user_device_type"]})["device"])
    contacts = current_contacts(users)
    contacts = contacts.join(devices, F.col("user_device_type").eqNullSafe(F.col("_device")), "left").select(
        "user_id",
        composite_key("user_country", "user_state").alias("user"),
        "device_key",
        composite_key("user_id", "user_name").alias("user_details_key"),
    )
    teams = number_distinct(campaigns, "digital_marketing_team", "marketing_key").withColumnRenamed("digital_marketing_team", "_team")
    teams = broadcast_if(teams, estimated_distinct(campaigns, {"team": ["digital_marketing_team"]})["team"])
    return (
        events.join(teams, F.col("digital_marketing_team").eqNullSafe(F.col("_team")), "left")
        .join(contacts, "user_id", "left")
        .select(
            "feed", "campaign_id", "user_id", "campaign_result_key", "marketing_key", "user", "device_key",
            "user_details_key", "event_status", "user_response_time", "event_ts", "ingested_at",
        )
    )
