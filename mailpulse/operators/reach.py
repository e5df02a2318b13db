"""How many contacts a mix of campaigns reached, answered from stored daily summaries.

A summary is a theta sketch of the contacts that one campaign reached on one
day. Sketches can be united, intersected and subtracted, so questions such as
"A and B but not C, in March" need no feed row. Sets of up to ``2 ** LOG_ENTRIES``
contacts are held exactly; larger ones are estimated with a standard error of
about 0.4 percent of all contacts in the question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.functions.expressions import month_start, positive, utc_date
from mailpulse.sources.files import check_replaceable

LOG_ENTRIES = 16


def daily_reach(sent: DataFrame) -> DataFrame:
    """(campaign_id, day, contacts): one sketch of the contacts with a successful send, per campaign and UTC date."""
    known = F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    reached = sent.where(positive() & known).select("campaign_id", utc_date("event_ts").alias("day"), "user_id")
    return reached.groupBy("campaign_id", "day").agg(F.theta_sketch_agg("user_id", LOG_ENTRIES).alias("contacts"))


def store_daily_reach(sent: DataFrame, path: str) -> DataFrame:
    """Write the summaries to ``path`` in place of earlier ones and return them as stored."""
    summaries = daily_reach(sent)
    spark = summaries.sparkSession
    check_replaceable(spark, path)
    summaries.write.mode("overwrite").parquet(path)
    return spark.read.schema(summaries.schema).parquet(path)


def question(spark: SparkSession, name: str, first_day, last_day, reached_by: list[int], not_by: list[int] = ()) -> DataFrame:
    """One question for ``mix_reach``: contacts that all of ``reached_by`` and none of ``not_by`` reached in a period."""
    schema = "question string, first_day date, last_day date, reached_by array<bigint>, not_by array<bigint>"
    return spark.createDataFrame([(name, first_day, last_day, list(reached_by), list(not_by))], schema)


def mix_reach(summaries: DataFrame, questions: DataFrame) -> DataFrame:
    """(question, reached) for each of ``questions``, made by ``question`` and united as needed.

    Both days count. A campaign that reached nobody in the period leaves nobody
    in a mix it is required for. ``reached_by`` has to name a campaign.
    """
    asked = questions.select("*", F.explode(F.array(
        F.struct(F.lit(True).alias("wanted"), F.array_distinct("reached_by").alias("campaigns")),
        F.struct(F.lit(False).alias("wanted"), F.array_distinct("not_by").alias("campaigns")),
    )).alias("_s")).select("question", "first_day", "last_day", "_s.wanted", F.explode("_s.campaigns").alias("campaign_id"))
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    by_campaign = asked.join(summaries, "campaign_id").where(within).groupBy("question", "wanted", "campaign_id").agg(
        F.theta_union_agg("contacts", LOG_ENTRIES).alias("contacts")
    )
    wanted = by_campaign.where("wanted").groupBy("question").agg(
        F.theta_intersection_agg("contacts").alias("_all"), F.count(F.lit(1)).alias("_found")
    )
    unwanted = by_campaign.where("NOT wanted").groupBy("question").agg(F.theta_union_agg("contacts", LOG_ENTRIES).alias("_none"))
    mixed = questions.join(wanted, "question", "left").join(unwanted, "question", "left")
    complete = F.col("_found") == F.size(F.array_distinct("reached_by"))
    left = F.when(F.col("_none").isNull(), F.col("_all")).otherwise(F.theta_difference("_all", "_none"))
    return mixed.select("question", F.when(complete, F.theta_sketch_estimate(left)).otherwise(0).cast("bigint").alias("reached"))


def busiest_campaign(summaries: DataFrame) -> DataFrame:
    """The campaign that reached contacts on most days, the smallest id among equals; one row or none."""
    return summaries.groupBy("campaign_id").count().orderBy(F.desc("count"), "campaign_id").limit(1).select("campaign_id")


def monthly_reach_beside(summaries: DataFrame, other: DataFrame) -> DataFrame:
    """Per month and campaign: contacts reached, and how many of them the campaign in ``other`` reached too or did not.

    The months are united once per campaign, and the one row a month of the
    other campaign is set beside them.
    """
    monthly = summaries.groupBy(month_start("day").alias("month"), "campaign_id").agg(
        F.theta_union_agg("contacts", LOG_ENTRIES).alias("contacts")
    )
    theirs = monthly.join(F.broadcast(other), "campaign_id", "left_semi").select("month", F.col("contacts").alias("_other"))
    both = monthly.join(theirs, "month", "left")
    known = F.col("_other").isNotNull()
    reached = F.theta_sketch_estimate("contacts")
    return both.select(
        "month", "campaign_id", reached.alias("reached"),
        F.when(known, F.theta_sketch_estimate(F.theta_intersection("contacts", "_other"))).otherwise(0).alias("also_b"),
        F.when(known, F.theta_sketch_estimate(F.theta_difference("contacts", "_other"))).otherwise(reached).alias("not_b"),
    )
