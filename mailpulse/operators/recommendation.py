"""Which product to mail to each contact next, learned from what similar contacts opened and clicked."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import positive
from mailpulse.operators.numbering import number_distinct
from mailpulse.sources.tables import tag_feeds
from mailpulse.sources.workspace import shared_folder

CLICK_WEIGHT = 3


def product_interest(opens: DataFrame, clicks: DataFrame) -> DataFrame:
    """(user_id, marketing_product, interest): opens count once, clicks ``CLICK_WEIGHT`` times."""
    rows = tag_feeds({"open": opens, "click": clicks}, "user_id", "marketing_product", "event_status").where(
        positive() & F.col("user_id").isNotNull() & F.col("marketing_product").isNotNull()
    )
    weight = F.when(F.col("feed") == "click", CLICK_WEIGHT).otherwise(1)
    return rows.groupBy("user_id", "marketing_product").agg(F.sum(weight).cast("float").alias("interest"))


def next_product_recommendation(sent: DataFrame, opens: DataFrame, clicks: DataFrame, rank: int = 8) -> DataFrame:
    """One row per contact who was ever mailed or reacted: user_id, marketing_product, score, learned.

    Contacts and products are factorised by implicit feedback, and the product with
    the highest score is recommended, whether or not the contact got it before.
    Contacts who never opened or clicked anything get the product that most
    contacts liked, with a NULL score and ``learned`` false.
    """
    spark = sent.sparkSession
    shared_folder(spark)
    interest = product_interest(opens, clicks).checkpoint()
    liked = interest.groupBy("marketing_product").count().orderBy(F.desc("count"), "marketing_product").first()
    everyone = sent.where(F.col("user_id").isNotNull()).select("user_id").union(interest.select("user_id")).distinct()
    if liked is None:
        return everyone.limit(0).selectExpr("user_id", "string(NULL) AS marketing_product", "float(NULL) AS score", "false AS learned")
    contacts = number_distinct(interest, "user_id", "contact").checkpoint()
    products = number_distinct(interest, "marketing_product", "product").checkpoint()
    ratings = interest.join(contacts, "user_id").join(products, "marketing_product").select("contact", "product", "interest")
    learner = ALS(userCol="contact", itemCol="product", ratingCol="interest", implicitPrefs=True, rank=rank, alpha=10.0, seed=1)
    best = learner.fit(ratings).recommendForAllUsers(1).select("contact", F.inline("recommendations").alias("product", "score"))
    named = best.join(contacts, "contact").join(products, "product").select("user_id", "marketing_product", "score")
    return everyone.join(named, "user_id", "left").select(
        "user_id", F.coalesce("marketing_product", F.lit(liked.marketing_product)).alias("marketing_product"), "score",
        F.col("score").isNotNull().alias("learned"),
    )
