"""Token counts of whole texts, with each distinct pre-token encoded once in the whole corpus.

A byte-level BPE never merges across its pre-tokens, so a text has as many
tokens as its pre-tokens have pieces. The corpus is read once for its table of
pre-tokens, and a second time for how often each document uses them.

The few pre-tokens that make up most of any corpus are handed to every task.
There can be no more than ``1 / share`` of them, since each holds that share of
all occurrences. The others are rare, so a plain join on them has no hot key.
Token ids are never put together.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailpulse.llm.tokens import PRE_TOKEN, AddedTokens, byte_level_spec, spaced_words
from mailpulse.sources.workspace import shared_folder


class BatchWords:
    """The words of a batch of texts, each distinct one held once.

    ``codes`` points into ``distinct`` for every word with a space before it, and
    ``owners`` tells its text. ``firsts`` has the few words without a space before them.
    """

    def __init__(self, texts: pa.Array, added: AddedTokens):
        words, self.firsts, self.added, self.n_bytes = [pa.array([], pa.string())], [], [], []
        for owner, text in enumerate(texts):
            text = text.as_py() or ""
            parts = added.split(text)
            spaced = []
            for part in parts[::2]:
                first, *others = spaced_words(part)
                self.firsts.append((owner, first))
                spaced += others
            words.append(pa.array(spaced, pa.string()))
            self.added.append(len(parts) // 2)
            self.n_bytes.append(len(text.encode()))
        coded = pa.concat_arrays(words).dictionary_encode()
        self.codes, self.distinct = coded.indices.to_numpy(), coded.dictionary
        self.owners = np.repeat(np.arange(len(texts)), [len(w) for w in words[1:]])

    def pre_tokens(self) -> tuple[pa.Array, np.ndarray]:
        """The pre-tokens of all distinct words, and the code of the word that each is from."""
        # letters after a space are one pre-token
        plain = pc.and_(pc.string_is_ascii(self.distinct), pc.utf8_is_alpha(self.distinct)).to_numpy(zero_copy_only=False)
        others, codes = [], []
        for code in np.flatnonzero(~plain).tolist():
            found = PRE_TOKEN.findall(" " + self.distinct[code].as_py())
            others += found
            codes += [code] * len(found)
        whole = pc.binary_join_element_wise(" ", self.distinct.filter(pa.array(plain)), "")
        return pa.concat_arrays([whole, pa.array(others, pa.string())]), np.append(np.flatnonzero(plain), codes).astype(np.int64)


def added_tokens(tokenizer: str) -> AddedTokens:
    with open(tokenizer, encoding="utf-8") as f:
        return AddedTokens(byte_level_spec(f.read()))


def pre_token_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(pre_token, times, pieces) for every distinct pre-token of all texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = added_tokens(tokenizer)
        for batch in batches:
            words = BatchWords(batch.column(0), added)
            found, codes = words.pre_tokens()
            times = np.bincount(words.codes, minlength=len(words.distinct))[codes]
            firsts = [p for _, first in words.firsts for p in PRE_TOKEN.findall(first)]
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([found, pa.array(firsts, pa.string())]), pa.array(np.append(times, np.ones(len(firsts), np.int64)), pa.int64())
            ], ["pre_token", "times"])

    @F.arrow_udf("int")
    def pieces(pre_token: pa.Array) -> pa.Array:
        encoded = _tokenizer(tokenizer).encode_batch_fast(pre_token.to_pylist(), add_special_tokens=False)
        return pa.array(map(len, encoded), pa.int32())

    found = documents.select(F.col("text").cast("string")).mapInArrow(tally, "pre_token string, times bigint")
    counted = found.groupBy("pre_token").agg(F.sum("times").alias("times"))
    return counted.withColumn("pieces", pieces("pre_token"))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def count_uses(words: BatchWords, common: pa.Array, pieces: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Tokens of each text in common pre-tokens, and how often it uses rare ones, as (text, pre-token, times)."""
    found, codes = words.pre_tokens()
    firsts = [(owner, p) for owner, first in words.firsts for p in PRE_TOKEN.findall(first)]
    found = pa.concat_arrays([found, pa.array([p for _, p in firsts], pa.string())])
    place = pc.fill_null(pc.index_in(found, common), -1).to_numpy()
    own = np.append(pieces, 0)[place]  # a rare one is at -1
    by_word = np.bincount(codes, own[: len(codes)], len(words.distinct))
    first_owner = np.array([owner for owner, _ in firsts], np.int64)
    tokens = np.array(words.added, np.int64)
    for owners, count in ((words.owners, by_word[words.codes]), (first_owner, own[len(codes):])):
        tokens += np.bincount(owners, count, len(tokens)).astype(np.int64)

    rare = np.flatnonzero(place[: len(codes)] < 0)
    rare = rare[np.argsort(codes[rare], kind="stable")]
    each = np.bincount(codes[rare], minlength=len(words.distinct))  # rare pre-tokens of every word
    begin = np.cumsum(each) - each
    used = each[words.codes] > 0
    pair, times = np.unique(words.owners[used] * len(each) + words.codes[used], return_counts=True)
    owner, code = np.divmod(pair, max(1, len(each)))
    n = each[code]
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = rare[np.repeat(begin[code], n) + step]
    first_rare = np.flatnonzero(place[len(codes):] < 0)
    return tokens, (
        np.append(np.repeat(owner, n), first_owner[first_rare]), found.take(pa.array(np.append(at, len(codes) + first_rare))),
        np.append(np.repeat(times, n), np.ones(len(first_rare), np.int64)),
    )


def token_counts(documents: DataFrame, tokenizer: str, share: float = 1e-6) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``: UTF-8 bytes and tokens of the whole text.

    Tokens are counted as the tokenizer gives them for the text alone, without
    any it would add around it; an added token inside the text is one token. A
    NULL or empty text has none. Repeated rows each get their own row, and
    further columns are not read. The tokenizer has to be a byte-level BPE.
    """
    spark = documents.sparkSession
    path = os.path.join(shared_folder(spark), "pre-tokens", uuid.uuid4().hex)
    pre_token_table(documents, tokenizer).write.parquet(path)
    table = spark.read.parquet(path)
    least = (table.agg(F.sum("times")).first()[0] or 0) * share
    common = table.where((F.col("times") >= least) & (F.length("pre_token") <= 64)).select("pre_token", "pieces")
    held = spark.sparkContext.broadcast(common.toArrow())

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added, known = added_tokens(tokenizer), held.value.combine_chunks()
        pre_tokens, pieces = pa.concat_arrays(known["pre_token"].chunks or [pa.array([], pa.string())]), known["pieces"].to_numpy()
        for batch in batches:
            rows, words = batch.column(0).to_numpy(), BatchWords(batch.column(2), added)
            tokens, (owner, pre_token, times) = count_uses(words, pre_tokens, pieces)
            # no pre-token mixes this sign with digits, so these rows find no partner in the join and spread well
            totals = pa.array([f"\0{row}" for row in rows.tolist()], pa.string())
            none = pa.nulls(len(owner), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(rows, rows[owner])), pa.concat_arrays([batch.column(1), none]), pa.concat_arrays([totals, pre_token]),
                pa.array(np.append(tokens, times)), pa.concat_arrays([pa.array(words.n_bytes, pa.int64()), none]),
            ], ["_row", "doc_id", "pre_token", "times", "n_bytes"])

    texts = documents.select(
        F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    used = texts.mapInArrow(use, "_row bigint, doc_id bigint, pre_token string, times bigint, n_bytes bigint")
    counted = used.join(table.select("pre_token", "pieces"), "pre_token", "left")
    totals = counted.groupBy("_row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(F.col("times") * F.coalesce("pieces", F.lit(1))).alias("n_tokens")
    )
    return totals.drop("_row")
