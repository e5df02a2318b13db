"""Token files: the ids of a corpus in document order, packed word by word.

Format. A dataset is a folder of Parquet files. Each row is a frame of whole
documents and holds

* ``shard`` and ``first``: the part of the id range it belongs to, and how many
  ids of that part come before it;
* ``doc_ids`` and ``ends``: its documents, and where each one ends in the frame;
* ``words``: its ids by Simple-8b coding. Each little-endian 64-bit word has a
  selector in its low 4 bits that says how many ids of how many bits fill the
  other 60. Selector 0 is an escape: the word then holds a place in ``large``,
  the list of ids too wide for 60 bits;
* ``blocks``: the first word of every block of 128 ids. As each block starts a
  new word, all blocks are decoded at once.

Spark writes and reads the files, so they may lie in any store it reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailpulse.llm.tokens import ID_TYPE, known_words

BLOCK = 128
# About how many bytes of text are encoded at once.
PORTION = 8 << 20
# How many ids of how many bits each selector stands for.
COUNT = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# From which id on a selector is too narrow; and the densest selector (less one) for each small id.
LIMITS = np.uint64(1) << BITS[1:].astype(np.uint64)
DENSEST = np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)
IDS = pa.list_(pa.int64())
FRAME = pa.struct([
    ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", IDS), ("ends", IDS), ("words", pa.binary()),
    ("blocks", IDS), ("large", IDS),
])


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unsigned ids as 64-bit words, the first word of each block, and the ids that took an escape."""
    n, rows = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.array(ids, np.uint64)
    wide = np.flatnonzero(value >> np.uint64(60))
    large = value[wide]
    size = np.full(rows, BLOCK, np.uint8)
    size[-1] = n - (rows - 1) * BLOCK
    # the densest selector each id allows, then from the end of the blocks how far ids go on that allow it too
    allowed = np.zeros(rows * BLOCK, np.uint8)
    allowed[:n] = DENSEST[value] if value.max() < len(DENSEST) else np.searchsorted(LIMITS, value, "right")
    grid = np.ascontiguousarray(allowed.reshape(rows, BLOCK).T)
    selectors, most = np.arange(14, dtype=np.uint8)[:, None], COUNT[1:, None].astype(np.uint8)
    run = np.zeros((14, rows), np.uint8)
    choice = np.zeros((BLOCK, rows), np.uint8)
    for at in range(BLOCK - 1, -1, -1):
        left = np.where(size > at, size - np.uint8(at), 0).astype(np.uint8)
        run = (run + np.uint8(1)) * ((grid[at] <= selectors) & (left > 0))
        # if one selector fits, so does every less dense one
        fitting = (run >= np.minimum(most, left)).sum(0, dtype=np.uint8)
        choice[at] = np.where(fitting, 15 - fitting, 0)
    begins = np.zeros((rows, BLOCK), bool)
    block, at = np.arange(rows), np.zeros(rows, np.int64)
    while len(block):
        begins[block, at] = True
        at = at + COUNT[choice[at, block]]
        more = at < size[block]
        block, at = block[more], at[more]
    start = np.flatnonzero(begins)
    block, at = np.divmod(start, BLOCK)
    selector = choice[at, block]
    value[wide] = np.arange(len(wide))
    shifted = value << _shifts(selector, np.diff(np.append(start, n)))
    words = np.bitwise_or.reduceat(shifted, start) | selector
    return words, np.searchsorted(start, np.arange(rows) * BLOCK), large


def _shifts(selector: np.ndarray, count: np.ndarray) -> np.ndarray:
    """By how many bits each id is shifted in its word, where ``count`` ids share a word."""
    lane = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return (4 + lane * np.repeat(BITS[selector], count)).astype(np.uint64)


def decode(words: np.ndarray, blocks: np.ndarray, large: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` packed."""
    selector = (words & np.uint64(15)).astype(np.int64)
    before = np.cumsum(COUNT[selector]) - COUNT[selector]
    own = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    start = own * BLOCK + before - before[blocks][own]
    count = np.diff(np.append(start, n))  # the last word of a block may be filled in part
    mask = (np.uint64(1) << BITS.astype(np.uint64)) - np.uint64(1)
    ids = np.repeat(words, count) >> _shifts(selector, count) & np.repeat(mask[selector], count)
    if len(large):
        escaped = start[selector == 0]
        ids[escaped] = large[ids[escaped].astype(np.int64)]
    return ids


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in portions of about ``PORTION`` bytes, or of one row if that is larger."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * PORTION // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            size += held[-1].nbytes
            if size >= PORTION:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, frame_ids: int = 1 << 18, words_kept: int = 1_500_000
) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of doc_id.

    NULL and empty texts are written as ``end_id`` alone. A frame ends with the
    document that fills it, so a very long document has a frame of its own size.
    Rows with the same doc_id follow each other. ``path`` must not exist yet.
    Each Python worker remembers the ids of up to ``words_kept`` words.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, first = known_words(tokenizer, words_kept), TaskContext.get().partitionId(), 0
        doc_ids, texts, length = [], [], 0

        def frame() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), ID_TYPE)
            words, blocks, large = encode(ids)
            row = {
                "shard": shard, "first": first, "doc_ids": doc_ids, "ends": np.cumsum([len(t) // 4 for t in texts]),
                "words": words.astype("<u8").tobytes(), "blocks": blocks, "large": large.view(np.int64),
            }
            return pa.RecordBatch.from_struct_array(pa.array([row], FRAME))

        for rows in _portions(batches):
            for doc_id, ids in zip(rows.column(0).to_pylist(), tokens.encode(rows.column(1).combine_chunks())):
                doc_ids.append(doc_id)
                texts.append(ids.as_py() + end)
                length += len(texts[-1]) // 4
                if length >= frame_ids:
                    yield frame()
                    first += length
                    doc_ids, texts, length = [], [], 0
        if texts:
            yield frame()

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, from_arrow_type(FRAME)).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document from the files: doc_id, start (all ids before it), n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian 32-bit numbers. With
    ``with_ids`` the ids themselves are returned too, as ``ids`` (array).
    """
    numbers = ("doc_id", "shard", "at", "n_tokens", "ids_crc32")
    schema = pa.struct([(name, pa.int64()) for name in numbers] + [("ids", IDS)] * with_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                ends = frame["ends"]
                ids = decode(
                    np.frombuffer(frame["words"], "<u8"), np.array(frame["blocks"], np.int64),
                    np.array(frame["large"], np.int64).view(np.uint64), ends[-1],
                )
                narrow, rows = ids.astype(ID_TYPE), []
                for doc_id, a, b in zip(frame["doc_ids"], [0, *ends], ends):
                    row = {
                        "doc_id": doc_id, "shard": frame["shard"], "at": frame["first"] + a, "n_tokens": b - a,
                        "ids_crc32": zlib.crc32(narrow[a:b].tobytes()),
                    }
                    rows.append(row | ({"ids": ids[a:b].view(np.int64)} if with_ids else {}))
                yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))

    frames = spark.read.schema(from_arrow_type(FRAME)).parquet(path)
    totals = frames.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # one row per written partition
    offsets = totals.select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    rows = frames.mapInArrow(documents, from_arrow_type(schema)).join(F.broadcast(offsets), "shard")
    columns = ["n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return rows.select("doc_id", (F.col("_before") + F.col("at")).alias("start"), *columns)
