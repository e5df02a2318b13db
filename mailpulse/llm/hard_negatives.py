"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are exact integer inner products. Components become non-negative by a
bias, and those of several rows are laid side by side in one wide integer, in
fields that no sum can overflow. One multiplication per anchor component then
serves all these rows, and the scores are read off the fields. A double holds
integers of 53 bits exactly, so the products are plain matrix products; where
not even one field fits, Python's own integers take their place.

Anchors and rows are dealt into blocks, and every block of anchors meets every
block of rows in a task of its own. Each such meeting returns the few best rows per
anchor only, and these are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT_BITS = 53  # whole numbers that a double holds exactly
TILE = 512  # anchors scored at a time


def whole_components(vectors: pa.Array, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of whole-number vectors, (anchors, rows), through packed integers."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, rows))
    low_a, low_r = anchors.min(initial=0), rows.min(initial=0)
    highest = int(anchors.max(initial=0) - low_a) * int(rows.max(initial=0) - low_r) * width
    field = max(1, highest.bit_length())
    per_integer = max(1, EXACT_BITS // field)
    if field > EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        anchors, rows, low_a, low_r = whole(anchors), whole(rows), int(low_a), int(low_r)
    a, r = anchors - low_a, rows - low_r
    r = np.pad(r, ((0, -len(r) % per_integer), (0, 0)))
    packed = sum(r[n::per_integer] * 2 ** (field * n) for n in range(per_integer))
    products = a @ packed.T
    if field <= EXACT_BITS:
        products = products.astype(np.int64)
    scores = np.empty((len(a), len(r)), products.dtype)
    for n in range(per_integer):
        scores[:, n::per_integer] = products >> field * n & (1 << field) - 1
    # take the bias out again
    bias = low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1)[None, :] + low_a * low_r * width
    return (scores + bias)[:, : len(rows)].astype(np.int64)


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores are, highest first; of equal ones the earlier."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return at[np.argsort(-scores[at], kind="stable")[:count]]


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], pick: Callable, scale: float, schema: str) -> DataFrame:
    """``pick(anchor, row ids, same label, scores)`` for every anchor and block of rows; it yields tuples of ``schema``."""
    row_blocks, anchor_blocks = blocks

    def score(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        found = []
        if len(anchor_block) and len(row_block):
            row_block = row_block.sort_by("id")
            ids, labels = row_block["id"].to_numpy(), np.array(row_block["label"].to_pylist(), object)
            vectors = whole_components(row_block["vector"].combine_chunks(), scale)
            for at in range(0, len(anchor_block), TILE):
                part = anchor_block.slice(at, TILE)
                scores = packed_scores(whole_components(part["vector"].combine_chunks(), scale), vectors)
                for anchor, own in zip(part.drop(["vector"]).to_pylist(), scores):
                    found += pick(anchor, ids, labels == anchor["label"], own)
        columns = list(zip(*found)) or [()] * len(types)
        return pa.table([pa.array(c, pa.int64()) for c in columns], types)

    types = [field.split()[0] for field in schema.split(", ")]
    number = F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")
    every_anchor_block = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))
    every_row_block = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    dealt_rows = rows.select("*", number.alias("_rows")).select("*", every_anchor_block.alias("_anchors"))
    dealt_anchors = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int").alias("_anchors")).select(
        "*", every_row_block.alias("_rows")
    )
    tasks, keys = row_blocks * anchor_blocks, ["_anchors", "_rows"]
    left, right = (side.repartition(tasks, *keys).groupBy(*keys) for side in (dealt_anchors, dealt_rows))
    return left.cogroup(right).applyInArrow(lambda a, r: score(a, r), schema)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
    scale: float = 256.0, block: int = 65_536,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a band of the positive's score.

    ``rows`` and ``anchors`` have columns id, label and vector. An anchor's
    positives are its ``positives`` best other rows of the same label. Of the rows of other
    labels whose score lies between ``lowest`` and ``highest`` percent of the
    positive's, the best ``negatives`` are returned: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score. Higher scores
    come first, and smaller ids of equal ones.

    A NULL id, label or vector, and a NULL or infinite component or one that isn't a
    number, keep a row out on either side. Further columns are not read. An id is expected once in ``rows``; a repeated
    one counts as one more row. A vector counts as ending in zeros where others
    are longer. Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sides = [
        side.select(F.col("id").cast("bigint"), F.col("label").cast("string"), F.col("vector").cast("array<double>"))
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
        for side in (rows, anchors)
    ]
    n_rows, n_anchors = (side.count() for side in sides)
    # small tables are spread over all cores, large ones by what fits a task
    row_blocks = max(-(-n_rows // block), min(2 * spark.sparkContext.defaultParallelism, -(-n_rows // 1024)), 1)
    blocks = row_blocks, max(-(-n_anchors // block), 1)

    def nearest(anchor: dict, ids: np.ndarray, same: np.ndarray, scores: np.ndarray) -> list[tuple]:
        own = np.flatnonzero(same & (ids != anchor["id"]))
        best = own[first_places(scores[own], positives)]
        return [(anchor["id"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]

    best_first = [F.desc("positive_score"), F.asc("positive_id")]
    found = _meet(sides[0], sides[1], blocks, nearest, scale, "anchor_id bigint, positive_id bigint, positive_score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best_first))
    chosen = found.withColumn("_place", place).where(F.col("_place") <= positives)
    listed = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = sides[1].join(listed.withColumnRenamed("anchor_id", "id"), "id")

    def close(anchor: dict, ids: np.ndarray, same: np.ndarray, scores: np.ndarray) -> list[tuple]:
        other, out = np.flatnonzero(~same), []
        theirs = scores[other]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            within = np.flatnonzero((100 * theirs >= lowest * score) & (100 * theirs <= highest * score))
            best = other[within[first_places(theirs[within], negatives)]]
            out += [(anchor["id"], positive["positive_id"], i, score, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
        return out

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    near = _meet(sides[0], asking, blocks, close, scale, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), F.asc("negative_id")))
    ranked = near.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
