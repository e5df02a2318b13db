"""How far open rates can be trusted, and when they changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import normalized_team, utc_date

Z_95 = 1.959964  # 2.5 percent of a normal distribution lie beyond it on either side


def open_rate_confidence(opens: DataFrame) -> DataFrame:
    """Per campaign, its open percent and the range in which chance alone would put it 95 times out of 100.

    Chance draws contacts, not rows: a contact comes with all its rows, so
    repeated rows don't narrow the range. The range is that of a bootstrap over
    contacts, worked out from sums over them in one pass instead of by drawing: its spread
    and skew follow from each contact's opens beyond what the campaign's rate
    lets expect. With few contacts or one-sided outcomes it is a rough guide.
    """
    rated = opens.where(F.col("event_status").isin(0, 1) & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    contacts = rated.groupBy("campaign_id", "user_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("event_status").cast("double").alias("o")
    )
    n, o = F.col("n"), F.col("o")
    products = {"oo": o * o, "on": o * n, "nn": n * n, "ooo": o * o * o, "oon": o * o * n, "onn": o * n * n, "nnn": n * n * n}
    sums = contacts.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.sum("n").alias("rows"), F.sum("o").alias("opened"),
        *[F.sum(value).alias(name) for name, value in products.items()],
    ).withColumn("p", F.col("opened") / F.col("rows"))
    p = F.col("p")
    square = F.greatest(F.col("oo") - 2 * p * F.col("on") + p * p * F.col("nn"), F.lit(0.0))
    cube = F.col("ooo") - 3 * p * F.col("oon") + 3 * p * p * F.col("onn") - p * p * p * F.col("nnn")
    lean = F.coalesce(F.try_divide(cube, F.pow(square, F.lit(1.5))), F.lit(0.0)) * (Z_95**2 - 1) / 6

    def percent(z: float):
        reached = p + F.sqrt(square) / F.col("rows") * (z + lean)
        return F.greatest(F.lit(0.0), F.least(F.lit(100.0), 100 * reached))

    low, high = percent(-Z_95), percent(Z_95)
    return sums.select(
        "campaign_id", "contacts", F.col("rows").cast("bigint").alias("open_rows"), F.col("opened").cast("bigint").alias("opens"),
        (100 * p).alias("open_percent"), F.least(low, high).alias("low_percent"), F.greatest(low, high).alias("high_percent"),
    )


def stretches(rows: np.ndarray, opens: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each stretch of days with one open rate.

    The cut is the one with the least weighted square error, each stretch costing a
    penalty that grows with the noise between neighbouring days; of equal cuts the
    one with fewest stretches.
    """
    days, share = len(rows), opens / rows
    noise = (share[1:] - share[:-1]) ** 2 / (1 / rows[1:] + 1 / rows[:-1])
    penalty = 3 * np.log(days) * noise.mean() if days > 1 else 0.0
    n, o, squares = (np.append(0, np.cumsum(x)) for x in (rows, opens, opens * share))
    slack = 1e-9 * (1 + squares[-1])  # sums this close count as equal
    cost, pieces, start = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        error = squares[end] - squares[:end] - (o[end] - o[:end]) ** 2 / (n[end] - n[:end])
        total = cost[:end] + np.maximum(error, 0) + penalty
        near = np.flatnonzero(total <= total.min() + slack)
        start[end] = best = near[np.argmin(pieces[near])]
        cost[end], pieces[end] = total[best], pieces[best] + 1
    found, end = [], days
    while end:
        found.append((int(start[end]), end - 1))
        end = start[end]
    return found[::-1]


def open_rate_shifts(opens: DataFrame) -> DataFrame:
    """Per team, the stretches of days with a steady open rate; a new one starts where the rate shifted.

    Feeds are reduced to one row per team and UTC day first, so a team's task holds
    as many rows as there are days.
    """
    rated = opens.where(F.col("event_status").isin(0, 1) & F.col("event_ts").isNotNull())
    daily = rated.groupBy(normalized_team().alias("team"), utc_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("open_rows"), F.sum("event_status").alias("opens")
    )

    def cut(team: pd.DataFrame) -> pd.DataFrame:
        team = team.sort_values("day", ignore_index=True)
        parts = stretches(team["open_rows"].to_numpy(float), team["opens"].to_numpy(float))
        first, last = ([part[side] for part in parts] for side in (0, 1))
        sums = np.add.reduceat(team[["open_rows", "opens"]].to_numpy(), first)
        return pd.DataFrame({
            "team": team["team"][first].to_numpy(), "first_day": team["day"][first].to_numpy(), "last_day": team["day"][last].to_numpy(),
            "open_rows": sums[:, 0], "opens": sums[:, 1], "open_percent": 100 * sums[:, 1] / sums[:, 0],
        })

    return daily.groupBy("team").applyInPandas(
        cut, "team string, first_day date, last_day date, open_rows bigint, opens bigint, open_percent double"
    )
