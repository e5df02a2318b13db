"""Group contact ids that belong to one person through shared e-mail addresses.

Every id is linked to the smallest id that holds the same address, so an
address shared by many ids costs one link each, not one per pair. A person is a
connected component of those links. Ids that share no address are their own
person and take no part in the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.expressions import normalized_email
from mailpulse.operators.components import connected_components


def shared_address_links(users: DataFrame) -> DataFrame:
    """(a, b): each contact id with the smallest id that has the same address, where that is another one."""
    held = users.where(F.col("user_id").isNotNull()).select("user_id", normalized_email().alias("email"))
    held = held.where(F.col("email").isNotNull())
    first = held.groupBy("email").agg(F.min("user_id").alias("b"), F.max("user_id").alias("_last")).where(F.col("b") < F.col("_last"))
    return held.join(first, "email").where(F.col("user_id") > F.col("b")).select(F.col("user_id").alias("a"), "b").distinct()


def identity_resolution(users: DataFrame) -> DataFrame:
    """One row per contact id: its person (smallest id in its group) and group size."""
    groups = connected_components(shared_address_links(users)).withColumnRenamed("node", "user_id")
    ids = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    people = ids.join(groups, "user_id", "left").select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "person_id").select("user_id", "person_id", "group_size")
