"""How text filters act on each other, for every order in which they can be applied.

A document's fate in every order follows from the mask of filters it fails.
So each mask is worked out once, as one wide integer with a 64-bit field for
every step of every order: 1 where the documents of that mask are removed.
Adding up these integers, each times its number of documents, counts all steps
at once. A count of documents fits 64 bits, so no field runs into the next.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """What makes a text fail each filter but the last one, E, which takes out copies."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bit(n: int, of: Column) -> Column:
    return F.when(of, F.lit(1 << n)).otherwise(0)


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters they fail, and how many of them have each label.

    Bit i of ``mask`` stands for the i-th filter of ``ABCDE``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failing = list(text_filters(text).values())
    judged = documents.select(
        F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
        sum((_bit(n, fails) for n, fails in enumerate(failing)), F.lit(0)).alias("mask"),
    )
    rated = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(_bit(0, F.col("quality") == 1)).alias("good"), F.max(_bit(0, F.col("toxic") == 1)).alias("toxic")
    )
    known = judged.join(rated, "doc_id", "left").fillna(0, ["good", "toxic"])

    # of equal texts only the first is no copy: copies are collapsed before they meet, whatever their number
    kinds = known.groupBy("same", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    kind = F.struct("first", "part", "good", "toxic")
    per_text = kinds.groupBy("same", "mask").agg(F.collect_list(F.struct(kind.alias("kind"), "n")).alias("kinds"), F.min(kind).alias("original"))

    def counted(kind: Column, mask: Column, n: Column) -> Column:
        return F.struct(kind["part"].alias("part"), mask.alias("mask"), kind["good"].alias("good"), kind["toxic"].alias("toxic"), n.alias("n"))

    copies = F.transform("kinds", lambda k: counted(
        k["kind"], F.col("mask") + (1 << len(failing)), k["n"] - F.when(k["kind"] == F.col("original"), 1).otherwise(0)
    ))
    original = counted(F.col("original"), F.col("mask"), F.lit(1).cast("bigint"))
    each = per_text.select(F.inline(F.concat(F.array(original), copies)))
    return each.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


@lru_cache(maxsize=8)
def orders(filters: str) -> list[str]:
    """All orders of the filters, sorted."""
    return ["".join(order) for order in permutations(sorted(filters))]


@lru_cache(maxsize=256)
def outcome(mask: int, filters: str) -> int:
    """A wide integer with one 64-bit field per order and step: 1 where a document failing ``mask`` is removed."""
    fields = np.zeros((len(orders(filters)), len(filters)), "<u8")
    failed = {name for n, name in enumerate(filters) if mask >> n & 1}
    for row, order in enumerate(orders(filters)):
        removed_by = next((step for step, name in enumerate(order) if name in failed), None)
        if removed_by is not None:
            fields[row, removed_by] = 1
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int, filters: str) -> np.ndarray:
    """The fields of a sum of outcomes, one row per order and one column per step."""
    shape = len(orders(filters)), len(filters)
    return np.frombuffer(total.to_bytes(8 * shape[0] * shape[1], "little"), "<u8").astype(np.int64).reshape(shape)


def interactions(rows: list[dict], filters: str) -> dict[str, np.ndarray]:
    """The counts of one part, each by order and step, from its documents by mask."""
    removed, good, toxic = (
        unpack(sum(outcome(r["mask"], filters) * r[count] for r in rows), filters) for count in ("n", "good", "toxic")
    )
    total = sum(r["n"] for r in rows)
    fails = [sum(r["n"] for r in rows if r["mask"] >> n & 1) for n in range(len(filters))]
    only = [sum(r["n"] for r in rows if r["mask"] == 1 << n) for n in range(len(filters))]
    which = np.array([[filters.index(name) for name in order] for order in orders(filters)])
    shares = np.bincount(which.ravel(), removed.ravel(), len(filters)).astype(np.int64)
    return {
        "kept": total - removed.cumsum(axis=1), "removed": removed, "redundant": np.array(fails)[which] - removed,
        "unique_fails": np.array(only)[which], "good_lost": good, "toxic_lost": toxic, "shapley": shares[which],
    }


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters A to E, and step of that order: what the step removes and what it costs.

    The filters: A under 100 words, B under 80 % distinct words, C over 10 %
    capitals, D any of ``#$%&*|``, E a copy of a text with a smaller doc_id. A part
    is the documents of one ``lang``; NULL and empty make one part. Columns, all
    documents of the part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were removed earlier), ``unique_fails``
    (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed ones with
    that label), and ``shapley`` (removed by the step's filter over all orders).

    NULL texts count as empty. Of repeated rows one counts as the original.
    Documents without a label, or with a NULL one, are neither good nor toxic.
    Without documents there are no rows.
    """
    filters = "ABCDE"

    def audit(part: pa.Table) -> pa.Table:
        counts = interactions(part.select(["mask", "n", "good", "toxic"]).to_pylist(), filters)
        steps = len(filters)
        names = np.repeat(orders(filters), steps)
        columns = {
            "part": pa.array([part.column("part")[0].as_py()] * len(names), pa.string()), "filter_order": pa.array(names, pa.string()),
            "step": pa.array(np.tile(np.arange(1, steps + 1), len(names) // steps), pa.int32()),
        }
        return pa.table(columns | {name: pa.array(counts[name].ravel(), pa.int64()) for name in COUNTS})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in COUNTS)
    return mask_counts(documents, labels).groupBy("part").applyInArrow(audit, schema)
