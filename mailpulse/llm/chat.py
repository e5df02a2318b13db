"""Chat training texts from logged conversations, without their earlier snapshots.

A chat log often holds a conversation several times, as it grew. Each turn
gets a hash over all turns up to it. A conversation whose last hash turns up
inside a longer one is a snapshot of that one and is left out; of equal
conversations the one with the smallest id stays. The others are rendered.

All work is done by DataFrame functions. A long conversation is numbered,
hashed and rendered in stretches, so no task has to hold it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.sources.workspace import shared_folder

HASHES = ("_h0", "_h1", "_h2", "_h3")


def _hash_parts(*columns) -> list:
    """Two 64-bit hashes in four halves, so that their sums stay far below 64 bits."""
    hashes = [F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)]
    return [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]


def hashed_turns(conversations: DataFrame, stretch: int = 512) -> DataFrame:
    """Every turn with its place (from 1) and the hashes of the conversation up to it.

    Turns follow their number, then role and text; those without a number come
    last. Exactly repeated rows count once. ``stretch`` turn numbers at a time
    are sorted and summed together.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("bigint"), "role", "text").distinct()
    turns = turns.withColumn("_part", F.coalesce(F.floor(F.col("turn") / stretch), F.lit((1 << 63) - 1)))
    part = ["conv_id", "_part"]
    inside = Window.partitionBy(*part).orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)

    def before(totals: DataFrame, columns: list[str]) -> DataFrame:
        return totals.select(*part, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])

    sizes = turns.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    placed = turns.withColumn("_own", F.row_number().over(inside)).join(before(sizes, ["_n"]), part)
    placed = placed.withColumn("place", F.col("_n_before") + F.col("_own")).drop("_n_before", "_own")
    coded = placed.withColumns(dict(zip(HASHES, _hash_parts("place", F.coalesce("role", F.lit("")), F.col("role").isNull(),
                                                            F.coalesce("text", F.lit("")), F.col("text").isNull()))))
    sums = coded.groupBy(*part).agg(*[F.sum(h).alias(h) for h in HASHES])
    upto = Window.partitionBy(*part).orderBy("place")
    return coded.join(before(sums, list(HASHES)), part).select(
        "conv_id", "place", "role", "text", *[(F.sum(h).over(upto) + F.col(f"{h}_before")).alias(h) for h in HASHES]
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations in ``turns`` that are no prefix of another one."""
    last = turns.groupBy("conv_id").agg(F.max_by(F.struct("place", *HASHES), "place").alias("_last"))
    key = ["place", *HASHES]
    whole = last.select("conv_id", "_last.*").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    ends = last.select("conv_id", F.col("_last.place").alias("_n"))
    inner = turns.join(ends, "conv_id").where(F.col("place") < F.col("_n")).select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def chat_texts(conversations: DataFrame, turns_per_text: int = 256) -> DataFrame:
    """Rendered maximal conversations: conv_id, part (from 0), n_turns (of the conversation), text.

    Turns read ``<|im_start|>role``, a line end, the text and ``<|im_end|>``.
    A conversation of more than ``turns_per_text`` turns comes in several parts
    that read on from each other. Markers inside a text are broken up, so they
    can't fake a turn. A NULL role is rendered as ``unknown``, a NULL text as
    empty. Rows without conv_id are left out, and columns beyond conv_id, turn,
    role and text are not read.
    """
    shared_folder(conversations.sparkSession)
    turns = hashed_turns(conversations.where(F.col("conv_id").isNotNull())).checkpoint()
    safe = [F.replace(F.coalesce(c, F.lit(default)), F.lit("<|"), F.lit("< |")) for c, default in
            (("role", "unknown"), ("text", ""))]
    line = F.concat(F.lit("<|im_start|>"), safe[0], F.lit("\n"), safe[1], F.lit("<|im_end|>\n"))
    kept = turns.join(maximal_conversations(turns), "conv_id")
    parts = kept.groupBy("conv_id", F.floor((F.col("place") - 1) / turns_per_text).cast("int").alias("part")).agg(
        F.first("n_turns").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("_lines")
    )
    return parts.select("conv_id", "part", "n_turns", F.array_join("_lines.line", "").alias("text"))
