"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a linear classifier over
character n-grams decides between the languages that have a 1 there and those
that have a 0. A text goes to the language whose codeword is nearest to all
answers, each weighted by the loss it causes, so a few wrong bits do no harm.
A text whose best two languages are almost equally near is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

N_GRAMS = 4096  # buckets that n-grams are hashed to
LETTER = regex.compile(r"\p{L}")
# Digits and ASCII punctuation say nothing about a language.
LETTER_BYTES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
UNKNOWN = "und"
PREDICTED = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def n_gram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 2- and 3-byte sequences in the whole lower-case text."""
    counts = np.zeros(N_GRAMS)
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTER_BYTES) + b"  ", np.uint8)
    for at in range(0, len(data) - 2, 1 << 20):  # in parts that overlap by two bytes, to bound memory
        part = data[at : at + (1 << 20) + 2].astype(np.uint32)
        two = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA6B)
        three = (two ^ np.uint32(0x5BD1E995)) + part[2:] * np.uint32(0xC2B2AE35)
        for grams in (two, three):
            counts += np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=N_GRAMS)
    return np.sqrt(counts / counts.sum())


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language. Up to 6 languages get every possible split, others well-spread random ones."""
    if languages <= 6:
        splits = np.arange(2 ** (languages - 1) - 1)
        bits = (splits[:, None] >> np.arange(languages - 1)) & 1
        return np.column_stack([np.ones(len(splits), int), 2 * bits - 1]).T
    rng, best, distance = np.random.default_rng(seed), None, -1
    width = 8 * int(np.ceil(np.log2(languages)))
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, width))
        apart = (width - code @ code.T) // 2 + width * np.eye(languages, dtype=int)
        if apart.min() > distance and (abs(code.sum(0)) < languages).all():
            best, distance = code, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # (languages, bits)
    weights: np.ndarray  # (N_GRAMS + 1, bits), the last row is the bias

    def predict(self, text: str | None, min_margin: float = 0.1) -> dict:
        """Language, its share of the belief (0 to 1), and whether the runner-up comes within ``min_margin``."""
        if not text or not self.languages or not LETTER.search(text):
            return {"lang": UNKNOWN, "score": 0.0, "ambiguous": True}
        answers = n_gram_profile(text) @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -self.code * answers).sum(1)
        belief = np.exp(loss.min() - loss)
        belief /= belief.sum()
        best = int(belief.argmax())
        margin = belief[best] - np.delete(belief, best).max(initial=0)
        return {"lang": self.languages[best], "score": float(belief[best]), "ambiguous": bool(margin < min_margin)}


def fit(profiles: np.ndarray, names: list[str], rounds: int = 200, rate: float = 0.3, decay: float = 1e-5) -> LanguageModel:
    """Train all bit classifiers at once (logistic loss, every language weighs the same)."""
    languages = sorted(set(names))
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 1), int), np.zeros((N_GRAMS + 1, 1)))
    code = codewords(len(languages))
    own = np.searchsorted(languages, names)
    weight = (1 / np.bincount(own) / len(languages))[own][:, None]
    data = np.column_stack([profiles, np.ones(len(own))]).astype(np.float32)
    goal = code[own]
    theta, mean, square = np.zeros((N_GRAMS + 1, code.shape[1]), np.float32), 0.0, 0.0
    for at in range(1, rounds + 1):
        slope = -goal / (1 + np.exp(np.clip(goal * (data @ theta), -30, 30))) * weight
        gradient = data.T @ slope.astype(np.float32) + decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta = theta - rate * (mean / (1 - 0.9**at)) / (np.sqrt(square / (1 - 0.999**at)) + 1e-8)
    return LanguageModel(languages, code, theta.astype(np.float64))


def train(documents: DataFrame, usable: Column, sample: int = 4000) -> LanguageModel:
    """Fit on about ``sample`` documents, shared out evenly between the languages that ``lang`` names.

    Only rows where ``usable`` holds, with a text that has letters and a
    language, take part. A document is drawn by a hash of its id.
    """
    rows = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, N_GRAMS)), [])
    draws = 1 << 20
    quota = F.create_map(*[
        F.lit(x) for lang, n in counts.items() for x in (lang, min(draws, -(-draws * sample // (len(counts) * n))))
    ])

    @F.arrow_udf("binary")
    def profile(text: pa.Array) -> pa.Array:
        return pa.array(
            [n_gram_profile(t).astype(np.float16).tobytes() if LETTER.search(t) else None for t in (x.as_py() for x in text)],
            pa.binary(),
        )

    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(draws)) < quota[F.col("lang")])
    got = sorted(drawn.select("doc_id", "lang", profile("text").alias("x")).where(F.col("x").isNotNull()).collect())
    return fit(np.array([np.frombuffer(r.x, np.float16) for r in got]).reshape(-1, N_GRAMS), [r.lang for r in got])


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with a struct ``language`` (lang, score, ambiguous) found from the whole text alone.

    NULL texts and those without a letter are ``und`` with score 0. All columns
    of ``documents`` stay.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(PREDICTED))
    def predict(text: pa.Array) -> pa.Array:
        return pa.array([held.value.predict(t.as_py()) for t in text], PREDICTED)

    return documents.withColumn("language", predict.asNondeterministic()(F.col("text").cast("string")))
