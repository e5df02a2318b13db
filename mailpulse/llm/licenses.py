"""Find licence notices in documents by Dice coefficient over word bigrams.

A passage may start and end inside a line. It reaches from one bigram shared with
the template to another, and on by as many words as the template still has there,
but not past the line. So a changed word at an end counts as a difference, and a
notice is found within a paragraph just as on a line of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import OrderedDict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailpulse.llm.license_templates import TEMPLATES

# Words are runs of ASCII letters and digits and of all characters above ASCII, in lower case.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 or c == 10 else 32 for c in range(256))
FOUND = pa.list_(pa.struct([
    ("license", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())
]))
IN_BRACES = re.compile(r"\{([^}]*)\}")
Bigram = tuple[bytes, bytes]


def bigrams(words: list[bytes]) -> list[Bigram]:
    """The pairs of neighbouring words."""
    return list(zip(words, words[1:]))


def _dice(shared: int, size: int, template_size: int) -> float:
    return 2 * shared / (size + template_size)


class LicenseMatcher:
    """Finds the passages that reach ``threshold`` with a template and have the words that it puts in braces."""

    def __init__(self, templates: dict[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        # per template its name and, for each bigram, how many others come before and after it at least
        self.templates: list[tuple[str, dict[Bigram, tuple[int, int]]]] = []
        self.holders: dict[Bigram, list[int]] = {}
        self.musts: list[set[Bigram]] = []  # per template
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            grams = bigrams(text.encode().translate(WORD_BYTES).split())
            self.musts.append({gram for part in IN_BRACES.findall(text) for gram in bigrams(part.encode().translate(WORD_BYTES).split())})
            after = {gram: len(grams) - 1 - i for i, gram in enumerate(grams)}
            before = {gram: i for i, gram in reversed(list(enumerate(grams)))}
            for gram in before:
                self.holders.setdefault(gram, []).append(len(self.templates))
            self.templates.append((name, {gram: (before[gram], after[gram]) for gram in before}))

    def _passages(self, template: dict[Bigram, tuple[int, int]], grams: list[Bigram], edges: list[tuple[int, int]]) -> list[tuple]:
        """(-dice, words, first word, last word, shared bigrams) of the best passage from each possible start."""
        most = len(template) * (2 - self.threshold) / self.threshold  # a larger passage can't be alike enough
        starts, end = set(), {}
        for at, gram in enumerate(grams):
            if gram in template:
                before, after = template[gram]
                starts.add(max(edges[at][0], at - before))
                end[at] = min(edges[at + 1][1], at + 1 + after)
        found = []
        following: OrderedDict[Bigram, int] = OrderedDict()  # distinct bigrams from here on, by first place
        for first in range(len(grams) - 1, -1, -1):
            following[grams[first]] = first
            following.move_to_end(grams[first], last=False)
            if first not in starts:
                continue
            places, shared, ends = [], [0], []
            for gram, at in following.items():
                if len(places) > most:
                    break
                places.append(at)
                shared.append(shared[-1] + (gram in template))
                if gram in template:
                    ends.append(end[at])
            if _dice(shared[-1], shared[-1], len(template)) < self.threshold:
                continue
            sizes = [(last, bisect_left(places, last)) for last in ends]
            best = min((-_dice(shared[n], n, len(template)), last - first, first, last, shared[n]) for last, n in sizes)
            if -best[0] >= self.threshold:
                found.append(best)
        return found

    def scan(self, text: str | None) -> list[dict]:
        """The notices of a whole text, from the top.

        Of overlapping passages the closest match with a template stays, and
        between templates the one that shares most with the text.
        """
        data = (text or "").encode().translate(WORD_BYTES)
        grams = bigrams(data.split())
        shared: dict[int, int] = {}
        held = self.holders.keys() & set(grams)
        for gram in held:
            for at in self.holders[gram]:
                shared[at] = shared.get(at, 0) + 1
        near = [
            at for at, n in sorted(shared.items())
            if _dice(n, n, len(self.templates[at][1])) >= self.threshold and self.musts[at] <= held
        ]
        if not near:
            return []
        line_of: list[int] = []
        edges: list[tuple[int, int]] = []  # first and last word of each word's line
        for number, line in enumerate(data.split(b"\n")):
            words = len(line.split())
            edges += [(len(edges), len(edges) + words - 1)] * words
            line_of += [number] * words
        matches = []
        for at in near:
            name, template = self.templates[at]
            for dice, _, first, last, n in _apart(self._passages(template, grams, edges)):
                if self.musts[at].issubset(grams[first:last]):
                    matches.append((-n, dice, first, last, at, name))
        return [
            {"license": name, "dice": -dice, "first_line": line_of[first], "last_line": line_of[last]}
            for _, dice, first, last, _, name in sorted(_apart(matches), key=lambda m: m[2])
        ]


def _apart(matches: list[tuple]) -> list[tuple]:
    """The lowest of ``matches`` that don't overlap; the third and fourth fields are the first and last word."""
    taken: list[tuple] = []  # by first word
    for match in sorted(matches):
        at = bisect_left(taken, match[2], key=lambda m: m[2])
        if (at == 0 or taken[at - 1][3] < match[2]) and (at == len(taken) or match[3] < taken[at][2]):
            taken.insert(at, match)
    return taken


def license_notices(
    documents: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, threshold: float = 0.8
) -> DataFrame:
    """``documents`` with ``licenses``: name, similarity and lines (from 0) of each notice in the whole text.

    The list is empty for NULL and empty texts and those without a notice. All
    other columns stay; one named ``licenses`` is replaced.
    """
    matcher = LicenseMatcher(TEMPLATES if templates is None else templates, threshold)

    @F.arrow_udf(from_arrow_type(FOUND))
    def scan(text: pa.Array) -> pa.Array:
        return pa.array([matcher.scan(t.as_py()) for t in text], FOUND)

    return documents.withColumn("licenses", scan(F.col("text").cast("string")))
