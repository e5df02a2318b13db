"""Find benchmark questions and answers inside documents.

One Aho-Corasick automaton finds every window of 13 consecutive benchmark
words. Each distinct benchmark word becomes one symbol and all other words
share another, so a document is scanned once, one step per word, and a match
position is a word position. For documents with matches the word positions are
mapped back to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# ASCII letters (in lower case) and digits and all other characters above ASCII make words; the rest parts them.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
OTHER = "\x00"

PASSAGE = pa.struct([(name, pa.int64()) for name in ("first_word", "last_word", "start", "end")])
FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("passages", pa.list_(PASSAGE))])


def _symbol(n: int) -> str:
    """The character for benchmark word ``n``; surrogates are left out."""
    return chr(n + 1 if n < 0xD7FF else n + 0x801)


class WindowScanner:
    """Marks the words of a text that lie in a benchmark window.

    The automaton doesn't hold every window. It holds short runs of words that
    follow each other in an item, about half a window long, so that each window
    contains a whole one. A run found in a text is extended while text and item
    agree, and counts if it reaches a window's length. That takes about 15 bytes
    a character of the benchmark, a tenth of what all windows would take.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set] = {}
        for item_id, text in items:
            words = (text or "").encode().translate(WORD_BYTES).split()
            if words:
                coded = "".join([self.symbols.setdefault(w, _symbol(len(self.symbols))) for w in words])
                owners.setdefault(coded, set()).add(item_id)
        self.items = list(owners.items())
        run = (window + 1) // 2
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (coded, _) in enumerate(self.items):
            if len(coded) < window:
                places.setdefault(coded, []).append((number, 0))
                continue
            for at in range(0, len(coded) - run + 1, run):
                places.setdefault(coded[at : at + run], []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for pattern, found in places.items():
            self.automaton.add_word(pattern, (len(pattern), found))
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def _runs(self, coded: str) -> Iterator[tuple[int, int, int]]:
        """(item number, first word, last word) of every stretch of the text that follows an item for a window or more."""
        reached: dict[tuple[int, int], int] = {}  # by item and its offset to the text
        for last, (length, found) in self.automaton.iter(coded):
            for number, at in found:
                item, first = self.items[number][0], last - length + 1
                if reached.get((number, first - at), -1) >= last:
                    continue
                before, after = 0, 1
                while before < min(first, at) and coded[first - before - 1] == item[at - before - 1]:
                    before += 1
                while last + after < len(coded) and at + length - 1 + after < len(item) and coded[last + after] == item[at + length - 1 + after]:
                    after += 1
                reached[number, first - at] = end = last + after - 1
                if end - first + before + 1 >= min(self.window, len(item)):
                    yield number, first - before, end

    def scan(self, text: str | None) -> dict:
        words = (text or "").encode().translate(WORD_BYTES).split()
        found = {"n_words": len(words), "items": [], "passages": []}
        if self.empty or not words:
            return found
        get, items, hits = self.symbols.get, set(), []
        runs = list(self._runs("".join([get(w, OTHER) for w in words])))
        for first, last in sorted((first, last) for _, first, last in runs):
            if hits and first <= hits[-1][1] + 1:
                first, last = hits[-1][0], max(last, hits.pop()[1])
            hits.append((first, last))
        if hits:
            for number in {number for number, _, _ in runs}:
                items |= self.items[number][1]
            spans = [m.span() for m in WORD.finditer(text)]
            found["items"] = sorted(i for i in items if i is not None)
            found["passages"] = [
                {"first_word": a, "last_word": b, "start": spans[a][0], "end": spans[b][1]} for a, b in hits
            ]
        return found


@lru_cache(maxsize=1)
def _scanner(items: Broadcast, window: int) -> WindowScanner:
    return WindowScanner(items.value, window)


def _scan_with(items: Broadcast, window: int) -> Callable[[str], Column]:
    @F.arrow_udf(from_arrow_type(FOUND))
    def scan(text: pa.Array) -> pa.Array:
        scanner = _scanner(items, window)
        return pa.array([scanner.scan(t.as_py()) for t in text], FOUND)

    return scan


def _union_length(passages: list[dict]) -> int:
    total, reached = 0, -1
    for first, last in sorted((p["first_word"], p["last_word"]) for p in passages):
        total += max(0, last - max(first - 1, reached))
        reached = max(reached, last)
    return total


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, part: float = 0.05, block_chars: int = 3_000_000
) -> DataFrame:
    """One row per document: how much of it repeats benchmark items, which items, and where.

    Returns doc_id, n_words, n_hit (words inside any benchmark window), items
    (ids as sorted text), passages (word positions, and character offsets in
    the original text) and contaminated (any hit, and hits at least ``part`` of
    the words). An item shorter than ``window`` words is one window; one
    without words is none. NULL and empty texts have no words. Repeated items
    count once; an item without id marks words but isn't listed.

    The benchmark is broadcast in blocks of at most about ``block_chars``
    characters, about 50 MB in each Python worker. As a rule that is one block;
    with more, each document's findings are merged, with the same result.
    """
    size = benchmark.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        scan = _scan_with(spark.sparkContext.broadcast([tuple(r) for r in own.collect()]), window)
        found.append(texts.select("doc_id", scan("text").alias("_f")).select("doc_id", "_f.*"))
    if blocks > 1:
        merged = found[0]
        for more in found[1:]:
            merged = merged.unionByName(more)
        found[0] = merged.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.flatten(F.collect_list("passages")).alias("passages"),
        )

    @F.arrow_udf("bigint")
    def covered(passages: pa.Array) -> pa.Array:
        return pa.array(map(_union_length, passages.to_pylist()), pa.int64())

    per_passage = F.transform("passages", lambda p: p["last_word"] - p["first_word"] + 1)
    hit = covered("passages") if blocks > 1 else F.aggregate(per_passage, F.lit(0).cast("bigint"), lambda a, b: a + b)
    counted = found[0].withColumn("n_hit", hit)
    dirty = (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(part) * F.col("n_words"))
    return counted.select("doc_id", "n_words", "n_hit", "items", "passages", dirty.alias("contaminated"))
