"""Declared schemas of the campaign reporting inputs and reports.

Every field is nullable: the mailing tool's exports are not cleaned, so a
declared schema only fixes names, order and types. Reading CSV with one of
these schemas binds columns by position and turns a field that does not fit
its type into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_KINDS = ("sent", "open", "click", "unsubscribe")
"""The four event feeds, in scorecard order."""

FEED_TABLES = {
    "sent": "email_sent_events",
    "open": "email_open_events",
    "click": "email_click_events",
    "unsubscribe": "email_unsubscribe_events",
}
"""Table name of each feed."""

CAMPAIGN_TABLE = "campaign_details"
USER_TABLE = "user_details"
CAMPAIGN_EXPORT_TABLE = "campaign_exports"
PLANNED_SEND_TABLE = "planned_sends"

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("course_campaign_name", T.StringType()),
        T.StructField("campaign_agenda", T.StringType()),
        T.StructField("campaign_category", T.StringType()),
        T.StructField("campaign_agenda_sent", T.IntegerType()),
        T.StructField("campaign_agenda_open", T.IntegerType()),
        T.StructField("campaign_agenda_click", T.IntegerType()),
        T.StructField("campaign_agenda_unsubscribe", T.IntegerType()),
        T.StructField("digital_marketing_team", T.StringType()),
        T.StructField("course_campaign_start_date", T.StringType()),
        T.StructField("course_campaign_end_date", T.StringType()),
        T.StructField("marketing_product", T.StringType()),
    ]
)
CAMPAIGN_COLUMNS = CAMPAIGN_SCHEMA.fieldNames()

CAMPAIGN_EXPORT_SCHEMA = T.StructType([T.StructField("exported_at", T.TimestampType()), *CAMPAIGN_SCHEMA.fields])

PLANNED_SEND_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("planned_at", T.TimestampType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("course_campaign_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("campaign_date", T.StringType()),
        T.StructField("digital_marketing_team", T.StringType()),
        T.StructField("event_status", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("marketing_product", T.StringType()),
        T.StructField("user_response_time", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("user_country", T.StringType()),
        T.StructField("user_state", T.StringType()),
        T.StructField("user_timezone", T.StringType()),
        T.StructField("user_last_activity", T.IntegerType()),
        T.StructField("user_device_type", T.StringType()),
    ]
)
USER_COLUMNS = USER_SCHEMA.fieldNames()


def metric_fields(kind: str) -> list[T.StructField]:
    """The three scorecard fields of one feed kind."""
    return [
        T.StructField(f"campaign_actual_{kind}_percent", T.IntegerType()),
        T.StructField(f"campaign_actual_{kind}", T.LongType()),
        T.StructField(f"campaign_{kind}_positive", T.BooleanType()),
    ]


SCORECARD_SCHEMA = T.StructType(
    metric_fields("sent")
    + metric_fields("open")
    + metric_fields("click")
    + list(CAMPAIGN_SCHEMA.fields)
    + [T.StructField("campaign_result_key", T.StringType())]
    + metric_fields("unsubscribe")
)
SCORECARD_COLUMNS = SCORECARD_SCHEMA.fieldNames()
