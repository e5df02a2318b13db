"""Token counts, filter audit and hard negatives against plain computations, on made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailpulse.llm.filter_audit import filter_interactions
from mailpulse.llm.hard_negatives import hard_negatives, packed_scores
from mailpulse.llm.token_counts import token_counts
from mailpulse.llm.tokens import default_tokenizer

WORDS = "the old mill stands near a quiet river Über çà 42 don't x1y2 ... #tag BIG LOUD WORDS antidisestablishmentarianism".split()


def text_of(seed: int) -> str:
    draw = random.Random(seed)
    gaps = [" "] * 8 + ["  ", "\n", "\t ", "  ", "<|endoftext|>"]
    return "".join(draw.choice(WORDS) + draw.choice(gaps) for _ in range(draw.choice([0, 1, 3, 40, 150, 400])))


# made up for the tests
TEXTS = [None, "", None, " ", "\n \n", "<|endoftext|>", "same", "same", "same", *map(text_of, range(60)), text_of(5), text_of(5), "a " * 50_000]


@pytest.fixture(scope="module")
def documents(spark):
    """With columns named like those the operators make."""
    rows = [(i, t, [None, "", "en", "de"][i % 4], "mine", i, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part string, times bigint, mask int").repartition(5)


@pytest.mark.parametrize("share", [1e-6, 0.01, 2.0])  # all pre-tokens common, some, none
def test_token_counts_equal_the_tokenizer(documents, share):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, token_counts(documents, default_tokenizer(), share).collect())) == expected


def test_repeated_rows_are_counted_apart(documents):
    twice = documents.where("doc_id = 30").unionByName(documents.where("doc_id = 30"))
    one, other = token_counts(twice, default_tokenizer()).collect()
    assert one == other


def test_token_counts_of_nothing(documents):
    assert token_counts(documents.where("false"), default_tokenizer()).collect() == []


def fails(text: str, earlier: set[str]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text), "E": text in earlier,
    }
    return "".join(name for name, failed in tests.items() if failed)


def test_filter_audit_equals_applying_the_filters(spark, documents):
    labels = [(i, [0, 1, None][i % 3], [0, 0, 1, None][i % 4]) for i in range(0, len(TEXTS), 2)]
    rated = {i: (q, t) for i, q, t in labels}
    parts, seen = {}, set()
    for i, text in enumerate(t or "" for t in TEXTS):
        parts.setdefault(["", "", "en", "de"][i % 4], []).append((fails(text, seen), *rated.get(i, (0, 0))))
        seen.add(text)
    expected = {}
    for part, docs in parts.items():
        taken = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                redundant = sum(name in d[0] for d in docs) - sum(name in d[0] for d in left)
                left = [d for d in left if name not in d[0]]
                taken[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), redundant, sum(d[0] == name for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)
                ]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(taken[order[step - 1]])
    schema = "doc_id bigint, quality int, toxic int"
    got = filter_interactions(documents, spark.createDataFrame(labels, schema)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == expected
    assert len(got) == 600 * len(parts)


def test_filter_audit_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {(r.good_lost, r.toxic_lost) for r in filter_interactions(documents, none).collect()} == {(0, 0)}
    assert filter_interactions(documents.where("false"), none).collect() == []


@pytest.mark.parametrize("size", [0, 3, 200, 10**6, 2**29])
def test_packed_scores_are_exact(size):
    draw = np.random.default_rng(1)
    a, r = (draw.integers(-size, size + 1, (n, 7)) for n in (5, 11))
    assert (packed_scores(a.astype(float), r.astype(float)) == a @ r.T).all()
    assert packed_scores(np.zeros((0, 7)), np.zeros((3, 7))).shape == (0, 3)


def mined(rows: list[tuple], anchors: list[tuple]) -> list[tuple]:
    """Hard negatives by comparing each anchor with every row."""
    def usable(row):
        return None not in row and all(x is not None and math.isfinite(x) for x in row[2])

    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in filter(usable, rows)}
    out = []
    for anchor, label, vector in filter(usable, anchors):
        score = {i: sum(a * math.floor(256 * x) for a, x in zip(v, vector)) for i, (_, v) in whole.items()}
        ranked = sorted((-s, i) for i, s in score.items())
        for s, positive in [(s, i) for s, i in ranked if whole[i][0] == label and i != anchor][:5]:
            band = [(n, i) for n, i in ranked if whole[i][0] != label and 30 * -s <= 100 * -n <= 90 * -s]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(band[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [65_536, 40])  # one block of anchors, several
def test_hard_negatives_equal_comparing_all(spark, block):
    draw = random.Random(3)
    # made up: four labels around four centres, some vectors repeated, odd ones last
    rows = [(i, i % 4, [draw.gauss((i % 4 == k) / 3, 0.15) for k in range(6)]) for i in range(300)]
    rows += [(300 + i, (i + 1) % 4, v) for i, _, v in rows[:60]]
    rows += [(900, None, [0.1] * 6), (901, 1, None), (902, 1, [0.5, None] * 3), (903, 1, [math.nan] * 6), (904, 1, [math.inf] * 6), (905, 1, [0.0] * 6)]
    frame = spark.createDataFrame([(*r, "mine", 0) for r in rows], "id bigint, label int, vector array<float>, positives string, _rows int")
    exact = [(r.id, r.label, r.vector) for r in frame.collect()]  # as 32-bit numbers
    got = hard_negatives(frame, frame.where("id % 5 = 0"), block=block).collect()
    expected = mined(exact, [r for r in exact if r[0] % 5 == 0])
    assert sorted(map(tuple, got)) == expected and len(expected) > 1000


def test_hard_negatives_of_nothing(spark):
    rows = spark.createDataFrame([(1, 1, [0.5])], "id bigint, label int, vector array<float>")
    assert hard_negatives(rows, rows).collect() == []
    assert hard_negatives(rows.where("false"), rows).collect() == []
