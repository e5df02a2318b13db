"""Match an outside list of names and addresses, typing errors included, with the known contacts.

Candidates have addresses at most one typing error apart (a character missing,
added, replaced, or two swapped): such texts become equal when at most one
character is taken out of each. How much each kind of agreement between names
and addresses tells is then learned from the candidates themselves, without
labels, by expectation-maximisation (the Fellegi-Sunter model).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.functions.expressions import normalized_email, strip_white_space
from mailpulse.sources.workspace import shared_folder

CROWDED = 50
FAR = 3
COMPARED = ["given_name", "other_names", "address"]


def typing_error_keys(text: Column) -> Column:
    """Hashes of the text and of the text without any one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
    )
    return F.array_distinct(F.array_append(shorter, F.xxhash64(text)))


def _cleaned(people: DataFrame, person: str) -> DataFrame:
    """(id, name, email) ignoring case and spacing; people without an address are left out."""
    name = F.lower(F.regexp_replace(strip_white_space(F.coalesce("user_name", F.lit(""))), r"\s+", " "))
    return people.select(person, name.alias("name"), normalized_email().alias("email")).where("email IS NOT NULL")


def _records(people: DataFrame, person: str) -> DataFrame:
    """Distinct (name, email) with the smallest id that has them."""
    return people.groupBy("name", "email").agg(F.min(person).alias(person))


def candidates(entries: DataFrame, contacts: DataFrame) -> DataFrame:
    """(entry, contact) numbers of records whose addresses are at most one typing error apart.

    At an address shared by more than ``CROWDED`` records the names must be that
    close too, so that its entries don't meet all of its contacts.
    """
    crowded = contacts.groupBy("email").count().where(F.col("count") > CROWDED).select("email")
    at_address = F.explode(typing_error_keys(F.col("email"))).alias("key")
    by_name = F.explode(typing_error_keys(F.col("name"))).alias("key")
    entry_keys = entries.select("entry", at_address)
    plain = _shuffled(entry_keys).join(contacts.join(crowded, "email", "left_anti").select("contact", at_address), "key")
    near = _shuffled(entry_keys).join(crowded.select("email", at_address), "key").select("entry", "email").distinct()
    named = _shuffled(near).join(entries.select("entry", "name"), "entry").select("entry", "email", by_name)
    shared = _shuffled(named).join(contacts.join(crowded, "email", "left_semi").select("contact", "email", by_name), ["email", "key"])
    return plain.select("entry", "contact").unionByName(shared.select("entry", "contact")).distinct()


def _shuffled(table: DataFrame) -> DataFrame:
    """``table`` marked for shuffle joins: Spark takes exploded keys for as few as the compressed texts that they
    come from, and would broadcast them all."""
    return table.hint("merge")


def _errors(left: Column, right: Column) -> Column:
    """Edits between two texts: 0, 1, 2, or FAR for more."""
    edits = F.levenshtein(left, right, FAR - 1)
    return F.when(edits < 0, FAR).otherwise(edits)


def match_weights(patterns: np.ndarray, counts: np.ndarray, passes: int = 200) -> np.ndarray:
    """Probability that a pair with each pattern of differences is the same person, learned from how often each pattern occurs.

    ``patterns`` has one row per pattern and one column per compared part, from 0
    (equal) to FAR. Both groups start from plain expectations: same persons mostly
    agree, others mostly do not.
    """
    levels = np.arange(FAR + 1)
    same = np.tile([0.7, 0.12, 0.12, 0.06], (patterns.shape[1], 1))
    other = same[:, ::-1].copy()
    share, parts = 0.5, np.arange(patterns.shape[1])
    for _ in range(passes):
        a = share * same[parts, patterns].prod(axis=1)
        b = (1 - share) * other[parts, patterns].prod(axis=1)
        belief = a / (a + b)
        share = (counts @ belief + 1) / (counts.sum() + 2)
        for table, weight in ((same, counts * belief), (other, counts * (1 - belief))):
            for part in parts:
                seen = np.array([weight[patterns[:, part] == level].sum() for level in levels]) + 0.1
                table[part] = seen / seen.sum()
    return belief


def match_contacts(entries: DataFrame, contacts: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """The most probable contact for each entry of an outside list: (entry_id, user_id, match_probability).

    ``entries`` has entry_id, user_name and user_email; ``contacts`` is the contact
    export. Entries without an address, without a candidate or below
    ``min_probability`` are left out. Of equally probable contacts the one with
    fewer typing errors is taken, then the smallest id.
    """
    spark = contacts.sparkSession
    shared_folder(spark)
    cleaned = _cleaned(entries, "entry_id")
    listed = _records(cleaned, "entry_id").withColumn("entry", F.monotonically_increasing_id()).checkpoint()
    known = _records(_cleaned(contacts, "user_id"), "user_id").withColumn("contact", F.monotonically_increasing_id()).checkpoint()
    left = listed.select("entry", F.col("name").alias("_name"), F.col("email").alias("_email"))
    pairs = candidates(listed, known).join(_shuffled(left), "entry").join(_shuffled(known), "contact")

    def given(name):
        return F.substring_index(name, " ", 1)

    def others(name):
        return F.substring(F.col(name), F.length(given(name)) + 2, F.length(name))

    compared = pairs.select(
        "entry", "user_id",
        _errors(given("_name"), given("name")).alias("given_name"),
        _errors(others("_name"), others("name")).alias("other_names"),
        _errors(F.col("_email"), F.col("email")).alias("address"),
    ).checkpoint()
    seen = compared.groupBy(*COMPARED).count().collect()
    if not seen:
        return spark.createDataFrame([], "entry_id bigint, user_id bigint, match_probability double")
    patterns = np.array([[r[c] for c in COMPARED] for r in seen])
    beliefs = match_weights(patterns, np.array([r["count"] for r in seen], dtype=float))
    weights = spark.createDataFrame(
        [(*map(int, p), float(b)) for p, b in zip(patterns, beliefs)],
        ", ".join(f"{c} int" for c in COMPARED) + ", match_probability double",
    )
    errors = F.col("given_name") + F.col("other_names") + F.col("address")
    ranked = compared.join(F.broadcast(weights), COMPARED).where(F.col("match_probability") >= min_probability)
    best = ranked.groupBy("entry").agg(F.min(F.struct((-F.col("match_probability")).alias("p"), errors.alias("errors"), "user_id")).alias("best"))
    matched = _shuffled(best).join(listed.select("entry", "name", "email"), "entry")
    found = _shuffled(cleaned.distinct()).join(matched, ["name", "email"])
    return found.select("entry_id", F.col("best.user_id").alias("user_id"), (-F.col("best.p")).alias("match_probability"))
