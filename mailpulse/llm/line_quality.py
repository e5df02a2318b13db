"""Keep documents whose lines are mostly content, by labelling lines in sequence.

A linear-chain conditional random field reads a document line by line. Each
line is described by a few shares (symbols, capitals, digits, repeated words,
...), and Viterbi decoding finds the likeliest sequence of content and
boilerplate lines, so that a doubtful line follows its neighbours. The share
of words in content lines decides whether a document is kept. Documents that
are very short or repeat themselves fail before that.

The field is trained here, from documents with a quality label. Lines of good
ones stand for content, lines of bad ones for boilerplate. Pieces of both are
joined into training texts in which the labels change from piece to piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Classes of the bytes of UTF-8 text; 0 is any other.
SPACE, UPPER, LOWER, DIGIT, SYMBOL, MARK, CONTINUATION = range(1, 8)
CLASS = np.zeros(256, np.int64)
CLASS[0x80:0xC0] = CONTINUATION
for _class, _members in (
    (SPACE, b" \t\n\v\f\r"), (UPPER, range(65, 91)), (LOWER, range(97, 123)), (DIGIT, range(48, 58)),
    (SYMBOL, b"#*$%&|<>"), (MARK, b"!=_~^@{}[]\\/"),
):
    CLASS[list(_members)] = _class

N_FEATURES = 9
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = pa.struct([*((name, pa.int64()) for name in COUNTS), ("content_share", pa.float64())])


def _repeated(ids: np.ndarray, distinct: int) -> np.ndarray:
    """Which words lie in a run of three that occurs at least twice in the text."""
    marked = np.zeros(len(ids), bool)
    if len(ids) < 4:
        return marked
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct > 2_000_000:  # the product of three would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * distinct + ids[2:]
    order = np.argsort(runs, kind="stable")
    equal = np.diff(runs[order]) == 0
    again = np.zeros(len(runs), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    for shift in range(3):
        marked[shift : shift + len(again)] |= again
    return marked


def describe(text: str | None) -> tuple[dict, np.ndarray, np.ndarray]:
    """Counts over the whole text, and for each line with a word its features and number of words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    kind = CLASS[data]
    breaks = np.append(0, np.flatnonzero(data == 10) + 1)
    kind_in_line = np.repeat(np.arange(len(breaks)) * 8, np.diff(np.append(breaks, len(data)))) + kind
    found = np.bincount(kind_in_line, minlength=8 * len(breaks)).reshape(-1, 8)
    totals = found.sum(0)
    space = kind == SPACE
    starts = np.flatnonzero(~space & np.append(True, space)[: len(data)])
    counts = {
        "n_words": len(starts), "word_chars": int(len(data) - totals[SPACE] - totals[CONTINUATION]),
        "n_symbols": int(totals[SYMBOL]), "n_dup_lines": 0, "n_repeat_words": 0,
    }
    if not len(starts):
        return counts, np.zeros((0, N_FEATURES), np.float32), np.zeros(0)
    seen: set[str] = set()
    for line in text.split("\n"):
        if line not in seen:
            seen.add(line)
        elif line.strip(" \t\n\v\f\r"):
            counts["n_dup_lines"] += 1
    known: dict[bytes, int] = {}
    split = data.tobytes().split()
    ids = np.fromiter((known.setdefault(w, len(known)) for w in split), np.int64, len(split))
    counts["n_repeat_words"] = int(_repeated(ids, len(known)).sum())
    stutter = np.append(False, ids[1:] == ids[:-1])

    line_of = np.searchsorted(breaks, starts, "right") - 1
    words = np.bincount(line_of, minlength=len(breaks))
    rows = np.flatnonzero(words)
    found, words = found[rows].astype(np.float64), words[rows].astype(np.float64)
    visible = found.sum(1) - found[:, SPACE]
    marks, letters = found[:, SYMBOL] + found[:, MARK], found[:, UPPER] + found[:, LOWER]
    features = np.stack([
        np.ones(len(rows)),
        marks / visible,
        np.minimum(marks / words, 2),
        found[:, UPPER] / np.maximum(letters, 1) * (found[:, UPPER] > 3),
        np.bincount(line_of, stutter, len(breaks))[rows] / words,
        found[:, DIGIT] / visible,
        np.log1p(words) / 5,
        words < 4,
        np.minimum(visible / words / 10, 3),
    ], axis=1)
    return counts, features.astype(np.float32), words


@dataclass(frozen=True)
class LineField:
    """Weights of the chain: of each feature for boilerplate, and for a step between the two labels."""

    feature: np.ndarray  # (N_FEATURES,)
    step: np.ndarray  # (2, 2), from label to label; 0 is content, 1 boilerplate

    def boilerplate(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labelling (Viterbi); ties go to content."""
        score = features @ self.feature
        stay, into, back, stay_in = (float(x) for x in self.step.ravel())
        good, bad, came = 0.0, float(score[0]), []
        for s in score[1:].tolist():
            good_from_bad, bad_from_bad = bad + back > good + stay, bad + stay_in > good + into
            came.append((good_from_bad, bad_from_bad))
            good, bad = (
                bad + back if good_from_bad else good + stay,
                s + (bad + stay_in if bad_from_bad else good + into),
            )
        labels = [bad > good]
        for pointers in reversed(came):
            labels.append(pointers[labels[-1]])
        return np.array(labels[::-1])


def join_pieces(documents: list[tuple[np.ndarray, int]], seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training texts, as features and label of every line, made of pieces of ``documents`` (features, label).

    Good and bad documents are paired, the fewer ones used again, so both labels
    weigh much the same. Each pair makes one text: a document cut at a random line,
    with the other one between its two parts.
    """
    draw = np.random.default_rng(seed)
    kinds = [[x for x, label in documents if label == kind] for kind in (0, 1)]
    texts = []
    for n in range(max(map(len, kinds)) if all(kinds) else 0):
        outer = int(draw.integers(2))
        around, between = (kinds[kind][n % len(kinds[kind])] for kind in (outer, 1 - outer))
        cut = int(draw.integers(len(around) + 1))
        lengths = [cut, len(between), len(around) - cut]
        texts.append((np.concatenate([around[:cut], between, around[cut:]]), np.repeat([outer, 1 - outer, outer], lengths)))
    return texts


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.3, decay: float = 1e-5) -> LineField:
    """Maximum likelihood weights for texts given as features and label of every line; without texts, every line is content."""
    if not sequences:
        return LineField(np.zeros(N_FEATURES), np.zeros((2, 2)))
    longest = max(len(x) for x, _ in sequences)
    data = np.zeros((len(sequences), longest, N_FEATURES))
    mask, bad = np.zeros((len(sequences), longest)), np.zeros((len(sequences), longest))
    steps_seen = np.zeros((2, 2))
    for i, (x, labels) in enumerate(sequences):
        data[i, : len(x)], mask[i, : len(x)], bad[i, : len(x)] = x, 1, labels
        np.add.at(steps_seen, (labels[:-1], labels[1:]), 1)
    weight = np.full(len(sequences), 1 / mask.sum())
    steps_seen /= mask.sum()
    target = np.einsum("d,dt,dtf->f", weight, bad, data)
    theta, mean, square = np.zeros(N_FEATURES + 4), 0.0, 0.0
    for at in range(1, rounds + 1):
        feature, step = theta[:N_FEATURES], np.exp(theta[N_FEATURES:].reshape(2, 2))
        emit = np.stack([np.ones_like(mask), np.exp(np.clip(data @ feature, -30, 30) * mask)], axis=2)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            a = (ahead[:, t - 1] @ step) * emit[:, t]
            ahead[:, t] = np.where(mask[:, t, None] > 0, a / a.sum(1, keepdims=True), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            b = (behind[:, t + 1] * emit[:, t + 1]) @ step.T
            behind[:, t] = np.where(mask[:, t + 1, None] > 0, b / b.sum(1, keepdims=True), 1)
        node = ahead * behind
        node /= node.sum(2, keepdims=True)
        pair = ahead[:, :-1, :, None] * step * (emit[:, 1:] * behind[:, 1:])[:, :, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        gradient = np.append(
            np.einsum("d,dt,dtf->f", weight, mask * node[:, :, 1], data) - target,
            (np.einsum("d,dt,dtij->ij", weight, mask[:, 1:], pair) - steps_seen).ravel(),
        ) + decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta = theta - rate * (mean / (1 - 0.9**at)) / (np.sqrt(square / (1 - 0.999**at)) + 1e-8)
    return LineField(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def train(documents: DataFrame, labels: DataFrame, sample: int = 1000, max_lines: int = 64) -> LineField:
    """Fit the field on at most ``sample`` labelled documents of each quality.

    The sample is the documents with the lowest hash of their id; those of more
    than ``max_lines`` lines aren't used for training. Rows without a label
    or text are left out. Only the sampled documents are described.
    """
    rated = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    draw = F.xxhash64("doc_id")
    chosen = [rated.where(F.col("quality") == q).orderBy(draw, "doc_id").limit(sample) for q in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]).distinct())  # 2 * sample rows at most

    @F.arrow_udf("binary")
    def features(text: pa.Array) -> pa.Array:
        found = (describe(t)[1] for t in (x.as_py() for x in text))
        return pa.array([x.tobytes() if 0 < len(x) <= max_lines else None for x in found], pa.binary())

    rows = documents.select("doc_id", F.col("text").cast("string")).join(picked, "doc_id")
    # no filter on the features, since Spark would work them out below the join, for every document
    got = sorted(r for r in rows.select("doc_id", "quality", features("text").alias("x")).collect() if r.x is not None)
    return fit(join_pieces([(np.frombuffer(r.x, np.float32).reshape(-1, N_FEATURES), 1 - r.quality) for r in got]))


def line_quality(
    documents: DataFrame, field: LineField, min_words: int = 50, max_repeated: float = 0.5, min_content: float = 0.5
) -> DataFrame:
    """``documents`` with a struct ``quality``: counts, ``content_share``, ``base_failed`` and ``kept``.

    All columns of ``documents`` stay. A text fails the base rules with fewer
    than ``min_words`` words or more than ``max_repeated`` of them in repeated
    runs of three. Others are kept if at least ``min_content`` of their words
    lie in content lines. NULL and empty texts have no words, so they fail.
    """

    @F.arrow_udf(from_arrow_type(MEASURES))
    def measure(text: pa.Array) -> pa.Array:
        rows = []
        for t in (x.as_py() for x in text):
            counts, features, words = describe(t)
            content = words[~field.boilerplate(features)].sum() / words.sum() if len(words) else 0.0
            rows.append(counts | {"content_share": float(content)})
        return pa.array(rows, MEASURES)

    failed = (F.col("quality.n_words") < min_words) | (
        F.col("quality.n_repeat_words") > F.lit(max_repeated) * F.col("quality.n_words")
    )
    measured = documents.withColumn("quality", measure.asNondeterministic()(F.col("text").cast("string")))
    judged = measured.withColumn("quality", F.col("quality").withField("base_failed", failed))
    return judged.withColumn("quality", F.col("quality").withField(
        "kept", ~F.col("quality.base_failed") & (F.col("quality.content_share") >= min_content)
    ))
