"""Frequent sequences of product mailings that contacts received before they unsubscribed."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.sources.workspace import shared_folder

ANY_LENGTH = 2**31 - 1


def mails_before_unsubscribe(sent: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """(user_id, products): the products mailed to each contact up to the first unsubscribe, in order.

    A contact's mails up to then are gathered in one row.
    """
    used = positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    left = unsubscribes.where(used).groupBy("user_id").agg(F.min("event_ts").alias("_left_at"))
    mails = (
        sent.where(used & F.col("marketing_product").isNotNull())
        .join(left, "user_id")
        .where(F.col("event_ts") <= F.col("_left_at"))
        .select("user_id", "campaign_id", "marketing_product", "event_ts")
        .distinct()
    )
    in_order = F.sort_array(F.collect_list(F.struct("event_ts", "marketing_product")))
    return mails.groupBy("user_id").agg(in_order["marketing_product"].alias("products"))


def unsubscribe_mail_sequences(
    sent: DataFrame, unsubscribes: DataFrame, min_share: float = 0.05, min_contacts: int = 20
) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of the leaving contacts, and ``min_contacts``, received.

    Other mails may lie in between. Frequent sequences grow by one product a
    pass (PrefixSpan). Each pass goes over the contacts' lists where they are and
    only shuffles counts: lists are never copied for the sequences that they hold,
    which can be thousands for contacts with many mails.
    """
    spark = sent.sparkSession
    shared_folder(spark)
    mails = mails_before_unsubscribe(sent, unsubscribes).select(F.transform("products", lambda p: F.array(p)).alias("sequence"))
    # spread over all cores, as short lists can hold many sequences; more partitions would only send more counts
    lists = mails.repartition(spark.sparkContext.defaultParallelism).checkpoint()
    everyone = lists.count()
    # a little lower, as the product with the number of contacts is rounded up; the exact limits follow
    support = min(1.0, max(min_share, min_contacts / max(everyone, 1))) * (1 - 1e-9)
    miner = PrefixSpan(minSupport=support, maxPatternLength=ANY_LENGTH, maxLocalProjDBSize=1)
    share = F.col("freq") / F.lit(everyone)
    return (
        miner.findFrequentSequentialPatterns(lists)
        .where((F.size("sequence") >= 2) & (F.col("freq") >= min_contacts) & (share >= min_share))
        .select(F.flatten("sequence").alias("products"), F.col("freq").alias("contacts"), share.alias("share"))
    )
