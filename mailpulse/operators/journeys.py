"""Follow each mail from its plan to its send and on to the recipient's answers.

A contact can get one campaign several times, so an event belongs to the latest
earlier mail of the same campaign and contact. Mails and events are put in one
time line per (campaign, contact), where a running maximum carries the time of
the latest mail forward. That takes one shuffle and no join by time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.sources.tables import tag_feeds

PAIR = ["campaign_id", "user_id"]


def _complete(rows: DataFrame, at: str) -> DataFrame:
    return rows.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull() & F.col(at).isNotNull())


def _latest(is_mail: Column, at: str) -> Column:
    """The time of the latest mail at or before each row, NULL before the first; rows of one instant count as at it."""
    so_far = Window.partitionBy(*PAIR).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max(F.when(is_mail, F.col(at))).over(so_far)


def send_journeys(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per delivered mail with its first open, click and unsubscribe.

    Only rows with status 1 and complete ids and times count. An event before
    the first mail of its campaign to that contact belongs to none.
    """
    events = _complete(tag_feeds(feeds, *PAIR, "event_ts", "event_status").where(positive()), "event_ts")
    sent = events.withColumn("sent_at", _latest(F.col("feed") == "sent", "event_ts")).where(F.col("sent_at").isNotNull())
    names = {"open": "opened_at", "click": "clicked_at", "unsubscribe": "unsubscribed_at"}
    return sent.groupBy(*PAIR, "sent_at").agg(
        *[F.min(F.when(F.col("feed") == kind, F.col("event_ts"))).alias(name) for kind, name in names.items()]
    )


def planned_send_outcomes(planned: DataFrame, sent: DataFrame) -> DataFrame:
    """What became of each planned send: its send attempts, the successful ones and the first success.

    Sends without an earlier plan come together in one row per campaign and
    contact whose ``planned_at`` is NULL. Attempts at one instant are one
    attempt, successful if any of its rows has status 1; repeated plans count
    once.
    """
    plans = _complete(planned, "planned_at").select(*PAIR, F.col("planned_at").alias("at"), F.lit(True).alias("plan"))
    attempts = _complete(sent, "event_ts").select(
        *PAIR, F.col("event_ts").alias("at"), F.coalesce(positive(), F.lit(False)).alias("success")
    )
    together = plans.unionByName(attempts, allowMissingColumns=True).repartition(*PAIR)
    moments = together.groupBy(*PAIR, "at").agg(F.max("plan").alias("plan"), F.max("success").alias("success"))
    return moments.withColumn("planned_at", _latest(F.col("plan"), "at")).groupBy(*PAIR, "planned_at").agg(
        F.count("success").alias("attempts"),
        F.count_if("success").alias("successes"),
        F.min(F.when(F.col("success"), F.col("at"))).alias("first_success"),
    )


def planned_send_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Per campaign, the ``planned_send_outcomes`` counted, and the mean delay of delivered plans in minutes.

    ``unplanned`` counts successful sends beyond the first of each plan.
    """
    planned = F.col("planned_at").isNotNull()
    delivered = planned & (F.col("successes") > 0)
    delay = F.unix_micros("first_success") - F.unix_micros("planned_at")
    return outcomes.groupBy("campaign_id").agg(
        F.count_if(planned).alias("planned"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(planned & (F.col("successes") == 0) & (F.col("attempts") > 0)).alias("failed"),
        F.count_if(planned & (F.col("attempts") == 0)).alias("unattempted"),
        (F.sum("successes") - F.count_if(delivered)).alias("unplanned"),
        (F.avg(F.when(delivered, delay)) / 60_000_000).alias("mean_delay_minutes"),
    )
