"""Pack documents into fixed-length training sequences with next to no padding.

Method: minimum bin slack. Each sequence takes the longest piece left, then a
subset-sum over the lengths still available, held as bits of one integer,
finds the combination that fills the rest best.

Only the number of pieces of each length matters for that choice. So the
search runs over a histogram of at most ``capacity`` counts, whatever the size
of the corpus, and every combination found is used as often as the counts
allow. The pieces themselves never leave the executors: each one is numbered
among those of its length, and that number tells its sequence and offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.llm.tokens import ID_TYPE, token_bytes
from mailpulse.sources.workspace import shared_folder

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, words_kept: int = 1_000_000
) -> DataFrame:
    """One row per piece of a document: its ids, then ``end_id``, cut only where longer than ``capacity``.

    Pieces are counted from 0; the first takes what full pieces leave over.
    ``start`` counts the document's ids before the piece. A NULL or empty text
    is one piece that holds ``end_id`` alone. Further columns are not read. Each
    Python worker remembers the ids of up to ``words_kept`` words, about 200
    bytes each; fewer take less memory and more time.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_bytes(tokenizer, words_kept).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                starts = [0, *range(first, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def _fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``lengths`` descends."""
    reachable, steps, goal = 1, [], 1 << room
    inside = (goal << 1) - 1
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length], room // length)):
            grown = reachable | (reachable << length) & inside
            if grown == reachable:
                break
            steps.append((length, reachable))
            reachable = grown
        if reachable & goal:
            break
    left, used = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            left -= length
            used[length] = used.get(length, 0) + 1
    return used


def fill_plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Which pieces go where, as rows (length, first number, pieces per sequence, first sequence, offset).

    Pieces of one length are numbered from 0. A row covers the numbers from its
    first one to the next row of that length. The rows are ordered by length
    and first number; their count follows the number of distinct lengths, not
    that of the pieces.
    """
    counts = {length: n for length, n in histogram.items() if n}
    lengths = sorted(counts, reverse=True)
    taken = dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        mix = _fullest(lengths, counts, capacity - longest)
        counts[longest] += 1
        mix[longest] = mix.get(longest, 0) + 1
        times = min(counts[length] // each for length, each in mix.items())
        offset = 0
        for length in sorted(mix, reverse=True):
            each = mix[length]
            plan.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            counts[length] -= times * each
            offset += length * each
        sequence += times
        if any(not counts[length] for length in mix):
            lengths = [length for length in lengths if counts[length]]
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` in it, without gaps from 0.

    ``pieces`` needs a ``length`` from 1 to ``capacity`` in every row; its other
    columns stay as they are. Pieces of equal length are interchangeable, so
    ties and repeated rows need no order. No rows in, no rows out.
    """
    spark = pieces.sparkSession
    shared_folder(spark)
    # pinned, since a piece must keep its partition and its place there
    kept = pieces.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).checkpoint()
    by_part = kept.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    histogram = {r[0]: r[1] for r in by_part.groupBy("length").agg(F.sum("_n")).collect()}
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = fill_plan(histogram, capacity)
    stride = max([1, *histogram.values()]) + 1
    keys = plan[:, 0] * stride + plan[:, 1]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        lengths, numbers = length.to_numpy(), number.to_numpy()
        row = plan[np.searchsorted(keys, lengths * stride + numbers, "right") - 1]
        nth, slot = np.divmod(numbers - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 3] + nth), pa.array(row[:, 4] + slot * lengths)], ["sequence_id", "offset"]
        )

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    numbered = kept.withColumn("_own", own).join(offsets, ["length", "_part"])
    placed = numbered.withColumn("_at", place("length", (F.col("_before") + F.col("_own")).cast("bigint")))
    return placed.select(*[F.col(c) for c in pieces.columns], "_at.sequence_id", "_at.offset")
