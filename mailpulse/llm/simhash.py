"""SimHash near-duplicates, searched through a Gray-order hierarchical index.

Two documents are linked when their 64-bit fingerprints differ in few bits.

* Equal fingerprints collapse first, so a group of exact copies is one row.
* Fingerprints within ``k`` differing bits agree on at least two of ``k + 2``
  bit ranges. Each fingerprint is dealt out once for every such pair of
  ranges, keyed by its bits there. That loses no link and spreads the search.
* The fingerprints of one key are sorted by Gray rank, which puts similar
  patterns side by side, and gathered into a tree. Each node holds the bits all
  its members share and its parent's members don't. A search adds up the
  differences on its way down, leaves out a whole group once they exceed the
  limit, and takes a whole group in one step where even its farthest member is
  within the limit.
* Links are cut down to a spanning forest while they are found, so a task holds
  no more of them than a few times its fingerprints. Groups are then merged
  across keys.
* Where very many fingerprints share a key, several tasks build the same tree
  and each searches it for its share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.operators.components import connected_components
from mailpulse.sources.workspace import shared_folder

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
FAN_OUT = 8


def simhash(text: str | None, words_per_shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of a whole text: a bit is 1 where over half of its shingles' hashes have it.

    Words are parted by ASCII white space, with A-Z in lower case. Fewer words
    than a shingle are one shingle; without any word the fingerprint is 0.
    """
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: 1 - words_per_shingle].tolist()
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[words_per_shingle - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.dtype("<u8"), len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint): one row per document, the fingerprint as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def of(text: pa.Array) -> pa.Array:
        values = [simhash(t, words_per_shingle, seed) for t in (x.as_py() for x in text)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return documents.select(F.col("doc_id"), of(F.col("text").cast("string")).alias("fingerprint"))


def gray_rank(fingerprint: np.ndarray) -> np.ndarray:
    """The place of each pattern in the order in which neighbours differ by one bit."""
    rank = fingerprint.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Links:
    """Links between ``n`` rows, cut down to a spanning forest whenever they are many more than the rows."""

    def __init__(self, n: int, spare: int):
        self.n, self.most = n, 2 * n + spare
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.parts.append((a, b))
        self.held += len(a)
        if self.held > self.most:
            self.reduced()

    def reduced(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked row with the first row it is joined to."""
        if self.held:
            joined = forest(self.n, *map(np.concatenate, zip(*self.parts)))
            linked = np.flatnonzero(joined != np.arange(self.n))
            self.parts, self.held = [(linked, joined[linked])], len(linked)
            return self.parts[0]
        return np.empty(0, np.int64), np.empty(0, np.int64)


class GrayIndex:
    """A forest over fingerprints, one tree per group of rows with an equal ``bucket``.

    Rows must be sorted by bucket, then Gray rank. ``levels`` runs from single
    fingerprints up to one root per bucket. A node has the bits shared by all of
    its members (``mask`` without the bits its parent's members share already),
    their values, and how many bits vary below it.
    """

    def __init__(self, bucket: np.ndarray, value: np.ndarray):
        n = len(value)
        everything = np.full(n, ~np.uint64(0))
        levels = [{"value": value, "shared": everything, "first": np.arange(n), "bucket": bucket}]
        while True:
            below = levels[-1]
            new = np.flatnonzero(np.diff(below["bucket"], prepend=below["bucket"][0] - 1))
            if len(new) == len(below["bucket"]):
                break
            place = np.arange(len(below["bucket"])) - np.repeat(new, np.diff(np.append(new, len(below["bucket"]))))
            start = np.flatnonzero(place % FAN_OUT == 0)
            size = np.diff(np.append(start, len(place)))
            head = below["value"][start]
            differing = np.bitwise_or.reduceat((below["value"] ^ np.repeat(head, size)) | ~below["shared"], start)
            levels.append({
                "value": head, "shared": ~differing, "first": below["first"][start],
                "bucket": below["bucket"][start], "child": start, "children": size,
            })
            below["mask"] = below["shared"] & np.repeat(differing, size)
        levels[-1]["mask"] = levels[-1]["shared"]
        self.levels = levels

    def links(self, limit: int, asking: np.ndarray, block: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
        """Row pairs that join what the searches for the rows ``asking`` link.

        With all rows asking, in one call or several, these join all rows within ``limit`` bits.
        """
        top = self.levels[-1]
        rows = np.diff(np.append(top["first"], len(self.levels[0]["value"])))
        root_of = np.repeat(np.arange(len(rows)), rows)
        found = Links(len(root_of), block)
        for at in range(0, len(asking), block):
            query = asking[at : at + block]
            self._descend(len(self.levels) - 1, query, root_of[query], np.zeros(len(query), np.int64), limit, found, block)
        return found.reduced()

    def _descend(self, level: int, query, node, apart, limit: int, found: Links, block: int) -> None:
        here, value = self.levels[level], self.levels[0]["value"]
        apart = apart + np.bitwise_count((value[query] ^ here["value"][node]) & here["mask"][node])
        vary = np.bitwise_count(~here["shared"][node])
        whole = apart + vary <= limit
        first = here["first"][node]
        other = whole & (first != query)
        found.add(query[other], first[other])
        open_ = ~whole & (apart <= limit)
        if not level or not open_.any():
            return
        query, node, apart = query[open_], node[open_], apart[open_]
        for at in range(0, len(query), block):
            q, n, a = query[at : at + block], node[at : at + block], apart[at : at + block]
            count = here["children"][n]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            self._descend(level - 1, np.repeat(q, count), np.repeat(here["child"][n], count) + place,
                          np.repeat(a, count), limit, found, block)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row it is joined to by the links, itself included."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label


def _bit_ranges(count: int) -> list[int]:
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def near_links(nodes: DataFrame, max_bits: int = 4, searches_per_task: int = 100_000) -> DataFrame:
    """(a, b): links between rows of ``nodes`` (id, fingerprint) whose fingerprints are near each other.

    ``nodes`` has each fingerprint once. Not every linked pair is returned, but
    any two linked rows are joined by a chain of the returned links. A key with
    more than ``searches_per_task`` rows is searched by several tasks.
    """
    masks = [a | b for a, b in combinations(_bit_ranges(max_bits + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []  # rows from the start of the last key on, which may go on in the next batch
        for batch in _with_end(batches):
            if batch is not None and len(batch):
                waiting.append([c.to_numpy() for c in batch.columns])
                if all(waiting[-1][n][-1] == waiting[0][n][0] for n in range(3)):
                    continue
            if not waiting:
                continue
            columns = [np.concatenate(c) for c in zip(*waiting)]
            mask, key, share, ids, prints, asks = columns
            new = np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]) | (share[1:] != share[:-1]))
            last = len(new) if batch is None else np.flatnonzero(new)[-1]
            waiting = [[c[last:] for c in columns]] if last < len(new) else []
            bucket = np.cumsum(new[:last])
            shared = np.bincount(bucket)[bucket] > 1
            bucket, ids, asks = bucket[shared], ids[:last][shared], asks[:last][shared]
            prints = prints[:last][shared].view(np.uint64)
            if not len(ids):
                continue
            order = np.lexsort((gray_rank(prints), bucket))
            bucket, ids, prints = bucket[order], ids[order], prints[order]
            a, b = GrayIndex(bucket, prints).links(max_bits, np.flatnonzero(asks[order]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    dealt = nodes.select(keys.alias("_mask", "_key"), "id", "fingerprint")
    sizes = dealt.groupBy("_mask", "_key").count().where(F.col("count") > searches_per_task)
    large = sizes.select("_mask", "_key", F.ceil(F.col("count") / searches_per_task).alias("_shares"))
    shares = F.coalesce("_shares", F.lit(1))
    shared_out = dealt.join(F.broadcast(large), ["_mask", "_key"], "left").select(
        "_mask", "_key", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)).alias("_share"), "id", "fingerprint", "_shares"
    )
    asks = (F.pmod(F.xxhash64("id"), shares) == F.col("_share")).cast("int")
    keyed = shared_out.select("_mask", "_key", "_share", "id", "fingerprint", asks.alias("_asks"))
    together = keyed.repartition("_mask", "_key", "_share").sortWithinPartitions("_mask", "_key", "_share")
    return together.mapInArrow(search, "a bigint, b bigint").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that a chain of near fingerprints
    reaches, the document's own included. NULL, empty and blank texts share
    fingerprint 0 and so form a group. Other columns are not read; doc_id is
    expected once per row, and a repeated one stays repeated.
    """
    shared_folder(documents.sparkSession)
    prints = fingerprints(documents, words_per_shingle, seed).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where(F.col("id").isNotNull()).checkpoint()
    groups = connected_components(near_links(nodes, max_bits))
    named = nodes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
