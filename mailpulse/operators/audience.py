"""Audience of campaigns that met their open target, by device and by state.

The open feed is the largest input here. Only opens of campaigns with an
open-positive scorecard row are kept, right where they are read if the list of
those campaigns is small enough to broadcast. They are collapsed to one row per
(campaign_id, user_id) with its row count before contact attributes are
attached by user_id. Every share is a row count,
so multiplying the pre-aggregated counts by the number of matching scorecard
rows, and summing over the matching contact rows, gives exactly the count of
the full join without ever materializing it. Both cross-tabs come out of one
aggregation over that join with conditional sums, so the feed is scanned and
shuffled once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import normalize_label, ratio, strip_white_space
from mailpulse.operators.joins import DEFAULT_BROADCAST_ROWS

DEVICE_PIVOT_VALUES = ("tablet", "mobile", "laptop")
"""Device columns of the device cross-tab, in cross-tab order."""

DEVICE_REPORT_ORDER = ("mobile", "tablet", "laptop")
"""Order of the device columns in the audience report."""

# The 48 state labels of the state cross-tab, in output order (spaces written
# as underscores). Delaware, Vermont and Wyoming are not on the list.
STATE_PIVOT_VALUES = (
    "Illinois", "California", "Georgia", "Arizona", "Florida", "West_Virginia",
    "Texas", "Massachusetts", "Wisconsin", "District_of_Columbia", "Kentucky", "Missouri", "Mississippi", "Alabama",
    "Ohio", "Michigan", "Oklahoma", "Virginia", "New_York", "Washington", "Colorado", "Pennsylvania", "Indiana",
    "North_Carolina", "Minnesota", "Tennessee", "New_Jersey", "Idaho", "Nevada", "Louisiana", "New_Mexico", "Maryland",
    "South_Carolina", "Oregon", "Connecticut", "Alaska", "Iowa", "Montana", "Rhode_Island", "Utah", "Arkansas", "Kansas", "Nebraska",
    "Hawaii", "North_Dakota", "New_Hampshire", "Maine", "South_Dakota",
)

REPORT_ATTRIBUTES = ("course_campaign_name", "campaign_agenda", "campaign_category", "digital_marketing_team", "marketing_product")


def open_positive_campaigns(scorecard: DataFrame) -> DataFrame:
    """campaign_id and how many open-positive scorecard rows carry it."""
    return (
        scorecard.where(F.col("campaign_open_positive"))
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("_scorecard_rows"))
    )


def _joined_weights(positive: DataFrame, open_feed: DataFrame, users: DataFrame, campaign_rows: int | None) -> DataFrame:
    opens = open_feed.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()).select("campaign_id", "user_id")
    if campaign_rows is not None and campaign_rows <= DEFAULT_BROADCAST_ROWS:
        opens = opens.join(F.broadcast(positive), "campaign_id").groupBy("campaign_id", "user_id").agg(
            F.count(F.lit(1)).alias("_opens"), F.first("_scorecard_rows").alias("_scorecard_rows")
        )
    else:  # collapse a hot campaign's opens before they meet in a shuffle join
        opens = opens.groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("_opens")).join(positive, "campaign_id")
    contacts = users.where(F.col("user_id").isNotNull()).select("user_id", "user_device_type", "user_state")
    return opens.join(contacts, "user_id", "inner").select(
        "campaign_id",
        "user_device_type",
        "user_state",
        (F.col("_opens") * F.col("_scorecard_rows")).alias("weight"),
    )


def audience_rows(scorecard: DataFrame, open_feed: DataFrame, users: DataFrame, campaign_rows: int | None = None) -> DataFrame:
    """The open feed joined to open-positive scorecard rows and to contacts.

    Returns (campaign_id, user_device_type, user_state, weight): one row per
    joined (campaign, recipient) pair and contact row, where ``weight`` is
    the number of rows the full three-way join holds for them. Callers
    aggregate these rows once for their own grouping. Statuses are not looked
    at; NULL ids never match. ``campaign_rows`` is an upper bound of the
    scorecard's rows, if known: a small scorecard is broadcast, so that the
    opens of a hot campaign are not shuffled on its id.
    """
    return _joined_weights(open_positive_campaigns(scorecard), open_feed, users, campaign_rows)


def device_share(scorecard: DataFrame, open_feed: DataFrame, users: DataFrame, campaign_rows: int | None = None) -> DataFrame:
    """Joined open-feed rows per (campaign_id, user_device_type).

    ``share`` counts rows with a non-NULL device, so the NULL group has 0.
    """
    rows = audience_rows(scorecard, open_feed, users, campaign_rows)
    return rows.groupBy("campaign_id", "user_device_type").agg(
        F.sum(F.when(F.col("user_device_type").isNotNull(), F.col("weight")).otherwise(F.lit(0))).cast("long").alias("share")
    )


def state_share(scorecard: DataFrame, open_feed: DataFrame, users: DataFrame, campaign_rows: int | None = None) -> DataFrame:
    """Joined open-feed rows per (campaign_id, stored user_state).

    The label replaces spaces with underscores after grouping, so two stored
    states that become equal keep two rows.
    """
    rows = audience_rows(scorecard, open_feed, users, campaign_rows)
    return rows.groupBy("campaign_id", "user_state").agg(
        F.sum(F.when(F.col("user_state").isNotNull(), F.col("weight")).otherwise(F.lit(0))).cast("long").alias("state_share")
    ).select("campaign_id", normalize_label("user_state").alias("user_state"), "state_share")


def device_pivot(shares: DataFrame, values=DEVICE_PIVOT_VALUES) -> DataFrame:
    """Cross-tab of device shares: one column per listed device, exact match.

    Cells with no matching row are NULL; a campaign with only unlisted
    devices keeps a row of NULLs. The value list is given, so no job is spent
    discovering it.
    """
    return shares.groupBy("campaign_id").agg(
        *[F.sum(F.when(F.col("user_device_type") == F.lit(v), F.col("share"))).alias(v) for v in values]
    )


def state_pivot(shares: DataFrame, values=STATE_PIVOT_VALUES) -> DataFrame:
    """Cross-tab of state shares: one column per listed label, exact match."""
    return shares.groupBy("campaign_id").agg(
        *[F.sum(F.when(F.col("user_state") == F.lit(v), F.col("state_share"))).alias(v) for v in values]
    )


def audience_pivots(rows: DataFrame, devices=DEVICE_PIVOT_VALUES, states=STATE_PIVOT_VALUES) -> DataFrame:
    """Both cross-tabs per campaign_id in one aggregation over ``audience_rows``."""
    label = normalize_label("user_state")
    device_cols = [F.sum(F.when(F.col("user_device_type") == F.lit(v), F.col("weight"))).alias(v) for v in devices]
    state_cols = [F.sum(F.when(label == F.lit(v), F.col("weight"))).alias(v) for v in states]
    return rows.groupBy("campaign_id").agg(*device_cols, *state_cols)


def _positive_scorecard_rows(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows of campaigns with an open-positive row, with that row count per campaign.

    Both the cross-tabs (through the count) and the report's attributes come
    from this one frame, so both depend on the same scorecard columns and
    Spark computes the feed aggregation behind them once, reusing its
    exchange. The window runs over the scorecard rows of one campaign id.
    """
    per_campaign = Window.partitionBy("campaign_id")
    return (
        scorecard.select("campaign_id", *REPORT_ATTRIBUTES, "campaign_open_positive")
        .withColumn("_scorecard_rows", F.sum(F.col("campaign_open_positive").cast("long")).over(per_campaign))
        .where(F.col("_scorecard_rows") > 0)
    )


def audience_report(
    scorecard: DataFrame,
    open_feed: DataFrame,
    users: DataFrame,
    devices=DEVICE_PIVOT_VALUES,
    states=STATE_PIVOT_VALUES,
    device_order=None,
    campaign_rows: int | None = None,
) -> DataFrame:
    """Campaign attributes with the device and state cross-tabs.

    Every scorecard row, open-positive or not, is joined on campaign_id to
    the cross-tabs, which exist only for open-positive campaigns with an
    audience; repeated scorecard rows repeat.
    """
    device_order = list(device_order or (DEVICE_REPORT_ORDER if tuple(devices) == DEVICE_PIVOT_VALUES else devices))
    rows = _positive_scorecard_rows(scorecard)
    positive = rows.select("campaign_id", "_scorecard_rows").distinct()
    pivots = audience_pivots(_joined_weights(positive, open_feed, users, campaign_rows), devices, states)
    attrs = rows.select("campaign_id", *REPORT_ATTRIBUTES)
    return attrs.join(pivots, "campaign_id", "inner").select(
        *REPORT_ATTRIBUTES, *device_order, "campaign_id", *states
    )


def with_listed_states(users: DataFrame, states=STATE_PIVOT_VALUES) -> DataFrame:
    """``users`` with each state written as its label on the list, whatever its case and padding; NULL if not on it."""
    listed = F.create_map(*[F.lit(text) for label in states for text in (label.lower(), label)])
    return users.withColumn("user_state", listed[F.lower(normalize_label(strip_white_space("user_state")))])


def audience_adjusted_open_index(open_feed: DataFrame, users: DataFrame, days_per_band: int = 90) -> DataFrame:
    """Each campaign's opens over the opens expected from its audience.

    Contacts are grouped by device and by days since their last activity, in
    bands of ``days_per_band``. A group's share of opened mails over all
    campaigns is what is expected of its members. Of a contact exported in
    several versions, the most recently active one counts.
    """
    version = F.struct(
        F.col("user_last_activity").isNull(), F.col("user_last_activity"), F.col("user_device_type").isNull(), F.col("user_device_type")
    )
    contacts = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(version).alias("_v")).select(
        "user_id", F.col("_v.user_device_type").alias("_device"), F.floor(F.col("_v.user_last_activity") / days_per_band).alias("_band")
    )
    seen = (
        open_feed.where(F.col("event_status").isin(0, 1) & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("campaign_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("event_status").alias("_opens"))
    )
    sums = [F.sum("_rows").alias("_rows"), F.sum("_opens").alias("_opens")]
    cells = seen.join(contacts, "user_id").groupBy("campaign_id", "_device", "_band").agg(*sums)
    usual = cells.groupBy("_device", "_band").agg(*sums).select(
        F.col("_device").alias("_d"), F.col("_band").alias("_b"), ratio("_opens", "_rows").alias("_usual")
    )
    same = F.col("_device").eqNullSafe(F.col("_d")) & F.col("_band").eqNullSafe(F.col("_b"))
    return cells.join(usual, same).groupBy("campaign_id").agg(
        F.sum("_rows").alias("open_rows"), F.sum("_opens").alias("opens"), F.sum(F.col("_rows") * F.col("_usual")).alias("expected_opens")
    ).withColumn("open_index", ratio("opens", "expected_opens"))


def audience_report_all_states(
    scorecard: DataFrame,
    open_feed: DataFrame,
    users: DataFrame,
    devices=DEVICE_PIVOT_VALUES,
    campaign_rows: int | None = None,
) -> DataFrame:
    """The audience report with one state column per state label found among the contacts.

    Columns follow label order; a label without an audience has NULLs. Spark
    resolves column names without regard to case, so a label that an earlier
    column has but for case (``ohio`` after ``Ohio``, ``Mobile`` after the device)
    gets the first free number from 2 appended (``ohio_2``). Devices and states
    are counted in one pass over the joined rows. One column per label means
    that all distinct labels pass through the driver.
    """
    scored = _positive_scorecard_rows(scorecard)
    positive = scored.select("campaign_id", "_scorecard_rows").distinct()
    label = normalize_label("user_state")
    labels = sorted(r[0] for r in users.select(label).distinct().collect() if r[0] is not None)
    names, taken = [], {c.lower() for c in (*REPORT_ATTRIBUTES, *devices, "campaign_id")}
    for found in labels:
        numbered = (f"{found}_{n}" for n in itertools.count(2))
        names.append(next(name for name in itertools.chain([found], numbered) if name.lower() not in taken))
        taken.add(names[-1].lower())
    cell = F.explode(F.array(F.concat(F.lit("device "), "user_device_type"), F.concat(F.lit("state "), label)))
    cells = _joined_weights(positive, open_feed, users, campaign_rows).select("campaign_id", "weight", cell.alias("_cell"))
    listed = [*(f"device {d}" for d in devices), *(f"state {s}" for s in labels)]
    pivots = cells.groupBy("campaign_id").pivot("_cell", listed).sum("weight").toDF("campaign_id", *devices, *names)
    attrs = scored.select("campaign_id", *REPORT_ATTRIBUTES)
    device_order = list(DEVICE_REPORT_ORDER if tuple(devices) == DEVICE_PIVOT_VALUES else devices)
    return attrs.join(pivots, "campaign_id", "inner").select(*REPORT_ATTRIBUTES, *device_order, "campaign_id", *names)
