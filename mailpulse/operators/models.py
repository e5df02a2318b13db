"""Propensity models and engagement segments, trained with Spark ML.

Features come only from the contact export and the campaign catalogue (and
the campaign id), never from the feeds themselves, so a score can be given
before a mail is sent. Contacts and campaigns that were exported in several
versions are first reduced to one feature row per id. Training rows are
collapsed to one weighted row per (campaign, contact, label), so repeated
deliveries weigh in without being processed again and again; logistic
regression then trains with distributed tree aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import normalized_team, ratio, strip_white_space
from mailpulse.operators.engagement import user_engagement_profile

# Days since last activity, split where engagement habits change.
ACTIVITY_SPLITS = [float("-inf"), 7.0, 14.0, 30.0, 60.0, 90.0, 180.0, 365.0, float("inf")]


def contact_features(users: DataFrame) -> DataFrame:
    """One feature row per user_id: device type (case and padding ignored), activity, state, zone."""
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.lower(strip_white_space("user_device_type"))).alias("device"),
            F.avg("user_last_activity").alias("activity"),
            F.min("user_state").alias("state"),
            F.min("user_timezone").alias("zone"),
        )
        .fillna({"device": "unknown", "state": "unknown", "zone": "unknown"})
    )


def campaign_features(campaigns: DataFrame) -> DataFrame:
    """One feature row per campaign_id: category, team, product and mean targets."""
    return (
        campaigns.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.min(F.lower(strip_white_space("campaign_category"))).alias("category"),
            F.min(normalized_team()).alias("team"),
            F.min("marketing_product").alias("product"),
            F.avg("campaign_agenda_open").alias("target_open"),
            F.avg("campaign_agenda_click").alias("target_click"),
            F.avg("campaign_agenda_unsubscribe").alias("target_unsubscribe"),
        )
        .fillna({"category": "unknown", "team": "unknown", "product": "unknown"})
    )


CONTACT_CATEGORIES = ["device", "state", "zone"]
CAMPAIGN_CATEGORIES = ["category", "team", "product"]
CATEGORICAL = [*CONTACT_CATEGORIES, *CAMPAIGN_CATEGORIES, "activity_band"]
NUMERIC = ["activity_filled", "activity_missing", "target_open", "target_click", "target_unsubscribe"]


def _with_features(pairs: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    joined = pairs.join(contact_features(users), "user_id", "inner").join(campaign_features(campaigns), "campaign_id", "left")
    return joined.fillna({"category": "unknown", "team": "unknown", "product": "unknown"}).select(
        "*",
        F.coalesce("activity", F.lit(-1.0)).alias("activity_filled"),
        F.col("activity").isNull().cast("double").alias("activity_missing"),
    ).fillna(0.0, subset=["target_open", "target_click", "target_unsubscribe"])


def _index(rows: DataFrame, columns: list[str]):
    """All categories of ``columns`` indexed in one pass over the contacts or campaigns that have them."""
    indexer = StringIndexer(inputCols=columns, outputCols=[f"{c}_idx" for c in columns], handleInvalid="keep")
    return indexer.fit(rows)


def _pipeline(label: str, users: DataFrame, campaigns: DataFrame) -> Pipeline:
    bands = Bucketizer(splits=ACTIVITY_SPLITS, inputCol="activity_filled", outputCol="activity_band_idx", handleInvalid="keep")
    indexers = [_index(contact_features(users), CONTACT_CATEGORIES), _index(campaign_features(campaigns), CAMPAIGN_CATEGORIES)]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL if c != "activity_band"] + ["activity_band_idx"],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight", regParam=0.01, maxIter=50)
    return Pipeline(stages=[bands, *indexers, encoder, assembler, model])


def propensity_scores(
    feed: DataFrame, users: DataFrame, campaigns: DataFrame, score_col: str
) -> DataFrame:
    """Train on rows of even user_id, score every distinct (campaign_id, user_id) of odd ones.

    Examples are feed rows with status 0 or 1 (the label) whose user_id is in
    the contact export. Returns (campaign_id, user_id, ``score_col``).
    """
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    examples = (
        feed.where(F.col("event_status").isin(0, 1) & F.col("user_id").isNotNull())
        .join(known, "user_id", "left_semi")
        .select("campaign_id", "user_id", F.col("event_status").cast("double").alias("label"))
    )
    training = (
        examples.where(F.col("user_id") % 2 == 0)
        .groupBy("campaign_id", "user_id", "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    scoring = examples.where(F.col("user_id") % 2 != 0).select("campaign_id", "user_id").distinct()
    model = _pipeline("label", users, campaigns).fit(_with_features(training, users, campaigns))
    scored = model.transform(_with_features(scoring, users, campaigns))
    return scored.select("campaign_id", "user_id", vector_to_array("probability")[1].alias(score_col))


def user_segmentation(feeds: dict[str, DataFrame], users: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Cluster recipients into engagement segments with k-means.

    Features per recipient: campaigns sent, opened, clicked and unsubscribed
    (log-scaled), open and click rates per send, days since last activity and
    device type, standardized. Returns one row per recipient with its
    ``segment`` and the behaviour it was clustered on.
    """
    profile = user_engagement_profile(feeds).drop("last_open_at")
    contacts = contact_features(users).select("user_id", "device", "activity")
    rows = profile.join(contacts, "user_id", "left").select(
        "user_id",
        "campaigns_sent",
        "campaigns_opened",
        "campaigns_clicked",
        "campaigns_unsubscribed",
        F.coalesce(F.col("device"), F.lit("unknown")).alias("device"),
        F.coalesce(F.col("activity"), F.lit(-1.0)).alias("activity"),
        F.coalesce(ratio("campaigns_opened", "campaigns_sent"), F.lit(0.0)).alias("open_rate"),
        F.coalesce(ratio("campaigns_clicked", "campaigns_sent"), F.lit(0.0)).alias("click_rate"),
    )
    logs = [F.log1p(c).alias(f"log_{c}") for c in ["campaigns_sent", "campaigns_opened", "campaigns_clicked", "campaigns_unsubscribed"]]
    rows = rows.select("*", *logs)
    numeric = [f"log_{c}" for c in ["campaigns_sent", "campaigns_opened", "campaigns_clicked", "campaigns_unsubscribed"]]
    numeric += ["open_rate", "click_rate", "activity"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="device", outputCol="device_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["device_idx"], outputCols=["device_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["device_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=segments, seed=seed),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select(
        "user_id",
        F.col("segment").cast("int").alias("segment"),
        "campaigns_sent",
        "campaigns_opened",
        "campaigns_clicked",
        "campaigns_unsubscribed",
        "device",
        "activity",
    )
