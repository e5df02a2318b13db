"""Share the credit for clicks among all teams whose mails led up to them.

A contact's mails up to a click form a path; the team of the next mail, or a
click, depends on the team of the last mail alone (an absorbing Markov chain).
A team's removal effect is the share of clicks that would be lost if every
path ended where it reaches that team.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import MICROS_PER_DAY, normalized_team, positive

MAIL, CLICK = 0, 1
STRETCH_DAYS = 30


def path_steps(sent: DataFrame, clicks: DataFrame) -> DataFrame:
    """How often what follows what on the contacts' time lines: (origin, next, steps).

    Both are (kind, team), NULL before a contact's first and after its last
    event. Time lines are cut into stretches of 30 days: steps inside a stretch
    are counted from its events, steps between stretches from their first and
    last events, so that a busy contact's events are spread over many tasks.
    """
    used = positive() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    mails = sent.where(used).select("user_id", "event_ts", F.lit(MAIL).alias("kind"), normalized_team().alias("team"), "campaign_id")
    clicked = clicks.where(used).select(
        "user_id", "event_ts", F.lit(CLICK).alias("kind"), F.lit(None).cast("string").alias("team"), F.lit(None).cast("bigint").alias("campaign_id")
    )
    stretch = F.floor(F.unix_micros("event_ts") / (STRETCH_DAYS * MICROS_PER_DAY))
    events = mails.unionByName(clicked).distinct().select(
        "user_id", stretch.alias("stretch"), F.struct("event_ts", "kind", "team").alias("event")
    )
    in_stretch = Window.partitionBy("user_id", "stretch").orderBy("event")
    inside = events.select(F.col("event").alias("origin"), F.lead("event").over(in_stretch).alias("next")).where("next IS NOT NULL")
    ends = events.groupBy("user_id", "stretch").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    by_contact = Window.partitionBy("user_id").orderBy("stretch")
    ends = ends.withColumns({"before": F.lag("last").over(by_contact), "after": F.lead("first").over(by_contact)})
    into = ends.select(F.col("before").alias("origin"), F.col("first").alias("next"))
    out = ends.where("after IS NULL").select(F.col("last").alias("origin"), F.col("after").alias("next"))
    steps = inside.unionByName(into).unionByName(out)
    return steps.groupBy(
        F.col("origin.kind").alias("origin_kind"), F.col("origin.team").alias("origin_team"),
        F.col("next.kind").alias("next_kind"), F.col("next.team").alias("next_team"),
    ).agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(start: np.ndarray, steps: np.ndarray, clicks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Share of the chance of a click that is lost without each team, from counts of what follows the start and each team."""
    totals = steps.sum(axis=1) + clicks + ends
    visits = np.linalg.inv(np.eye(len(totals)) - steps / totals[:, None])
    from_team = visits @ (clicks / totals)
    from_start = start / start.sum()
    reaches = from_start @ visits / np.diag(visits)
    return reaches * from_team / (from_start @ from_team)


def team_click_attribution(sent: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per team its distinct mails, removal effect and share of the paths that end with a click.

    The events are reduced to counts per pair of teams before the driver solves
    the chain, so its memory grows with the square of the number of teams only.
    The effects are NULL if no path has a click.
    """
    counted = path_steps(sent, clicks).collect()
    teams = sorted({r.next_team for r in counted if r.next_kind == MAIL}, key=lambda t: (t is not None, t or ""))
    at = {team: i for i, team in enumerate(teams)}
    n = len(teams)
    start, steps, clicked, ended, mails = np.zeros(n), np.zeros((n, n)), np.zeros(n), np.zeros(n), [0] * n
    for r in counted:
        if r.next_kind == MAIL:
            mails[at[r.next_team]] += r.steps
            (steps[at[r.origin_team]] if r.origin_kind == MAIL else start)[at[r.next_team]] += r.steps
        elif r.origin_kind == MAIL:
            (clicked if r.next_kind == CLICK else ended)[at[r.origin_team]] += r.steps
    rows = [(team, m, None, None) for team, m in zip(teams, mails)]
    if clicked.any():
        effects = removal_effects(start, steps, clicked, ended)
        credit = clicked.sum() * effects / effects.sum()
        rows = [(t, m, float(e), float(c)) for t, m, e, c in zip(teams, mails, effects, credit)]
    return sent.sparkSession.createDataFrame(rows, "team string, mails bigint, removal_effect double, credited_clicks double")
