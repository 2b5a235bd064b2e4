"""Quality classifier trained without labels.

Simple heuristics vote on every document: good, bad or no opinion.  Expectation
maximisation over the counts of vote patterns of the whole corpus estimates how
accurate each heuristic is, and so how likely a document with a given pattern is
good.  These posterior labels train a linear scorer on hashed word shapes, which
then judges all documents, also those no heuristic has an opinion on.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, corpus, hash_words, map_batches, text_sample, texts_of
from ledgerline.llm.linear import Sparse, fit_logistic, sigmoid

GOOD, BAD, SILENT = 1, 0, -1
FEATURES = 1 << 14
STRETCH = 200  # words; longer stretches of good text repeat more
SAMPLE_ROWS = 6000  # documents the scorer is trained on; votes and accuracies cover all

_SYMBOLS = string.punctuation.encode()
_DOUBLED = re.compile(rb"[!-/:-@\[-`{-~]{2,}")  # runs of symbols
# letters a, capitals A, digits 0; bytes of other scripts count as letters
_SHAPES = bytes(ord("0") if 48 <= b <= 57 else ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else b
                for b in range(256))


@dataclass(frozen=True)
class Profile:
    """What the heuristics look at: shares of a text's characters or words."""

    words: int
    capitals: float
    repeats: float
    variety: float
    letters: float
    doubled: float
    marks: float


def least_variety(words: list[bytes]) -> float:
    """Share of distinct words in the most repetitive stretch of ``STRETCH`` words."""
    starts = [*range(0, len(words) - STRETCH, STRETCH), max(0, len(words) - STRETCH)]
    return min(len(set(words[at:at + STRETCH])) for at in starts) / max(1, min(STRETCH, len(words)))


def profile(text: str) -> Profile:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(1, len(words)), max(1, sum(map(len, words)))
    letters = size - (len(data) - len(data.translate(None, _SYMBOLS + string.digits.encode())))
    return Profile(
        words=len(words),
        capitals=(len(data) - len(data.translate(None, string.ascii_uppercase.encode()))) / max(1, letters),
        repeats=sum(map(eq, words, words[1:])) / n,
        variety=least_variety(words),
        letters=letters / size,
        doubled=len(_DOUBLED.findall(data)) / n,
        marks=sum(1 for word in words if not word.strip(_SYMBOLS)) / n)


# Each heuristic: what it measures, the range it calls good, and the limits beyond which it calls a text bad.
# Between the two it is silent, and so are all of them on texts under MIN_WORDS words.
HEURISTICS = (
    ("capitals", (0.0, 0.15), (-1.0, 0.40)),
    ("repeats", (0.0, 0.05), (-1.0, 0.20)),
    ("variety", (0.45, 1.0), (0.25, 2.0)),
    ("letters", (0.92, 1.0), (0.88, 2.0)),
    ("doubled", (0.0, 0.03), (-1.0, 0.15)),
    ("marks", (0.0, 0.05), (-1.0, 0.20)),
)
MIN_WORDS = 10
DOUBT_WORDS = 15
MOST_FALSE_ALARMS = 0.002  # share of good documents that one heuristic may object to
SCALE = 5.0  # brings typical shares near one, where training converges fast


def votes(text: str) -> list[int]:
    """One vote per heuristic."""
    seen = profile(text)
    if seen.words < MIN_WORDS:
        return [SILENT] * len(HEURISTICS)
    out = []
    for name, (low, high), (least, most) in HEURISTICS:
        value = getattr(seen, name)
        out.append(GOOD if low <= value <= high else BAD if value < least or value > most else SILENT)
    return out


@dataclass
class Labellers:
    """Share of good documents, and for each heuristic the chance of each vote, if it votes, on good and on bad ones."""

    good: float
    on_good: np.ndarray  # heuristic x (bad, good)
    on_bad: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are good."""
        column, cast = np.arange(patterns.shape[1]), np.maximum(patterns, 0)
        odds = np.log(self.on_good[column, cast]) - np.log(self.on_bad[column, cast])
        odds = np.where(patterns == SILENT, 0, odds).sum(axis=1)  # silence says nothing
        return sigmoid(odds + np.log(self.good) - np.log1p(-self.good))


def estimate_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> Labellers:
    """Expectation maximisation over vote patterns (rows) and how many documents have each.

    Starts from trust in every objection: each heuristic looks for a fault of its own, so the
    others' approval says little about it.  A vote is never taken to be impossible.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        tables = []
        for weight in (counts * good, counts * (1 - good)):
            table = np.stack([np.bincount(column[column != SILENT], weight[column != SILENT], minlength=2)
                              for column in patterns.T]) + 0.5
            tables.append(table / table.sum(axis=1, keepdims=True))
        # BAD is column 0; taking more objections for errors would let a common fault pass for good
        tables[0][:, BAD] = np.minimum(tables[0][:, BAD], MOST_FALSE_ALARMS)
        share = float(np.clip((counts * good).sum() / max(1, counts.sum()), 0.01, 0.99))
        found = Labellers(share, *tables)
        good = found.posterior(patterns)
    return found


def shape_features(texts: list[str]) -> Sparse:
    """Shares of word beginnings and endings by shape, and of repeated words, hashed to ``FEATURES`` columns.

    ``DOUBT_WORDS`` extra words with a feature of their own let the scorer learn what to make of short texts.
    """
    names, rows, values = [], [], []
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        words, shapes = data.split(), data.translate(_SHAPES).split()
        found = Counter([shape[-3:] for shape in shapes])
        found.update([b"^" + shape[:2] for shape in shapes])
        found[b"=again"] = sum(map(eq, words, words[1:]))
        found[b"=doubt"] = DOUBT_WORDS
        names.extend(found)
        rows.extend([row] * len(found))
        values.extend(np.fromiter(found.values(), float, len(found)) / (len(words) + DOUBT_WORDS) * SCALE)
    feature = (hash_words(np.array(names, dtype=object)) % np.uint64(FEATURES)).astype(np.int64)
    return Sparse(len(texts), np.array(rows, dtype=np.int64), feature, np.array(values, dtype=float))


@dataclass
class QualityModel:
    labellers: Labellers
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good; 0 for texts without words."""
        scores = sigmoid(shape_features(texts).times(self.weights) + self.bias)
        return np.where([bool(text.strip()) for text in texts], scores, 0.0)


def train_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn a model from the votes on all of ``docs``.

    Accuracies come from every document.  The scorer is fitted on the
    ``sample_rows`` distinct texts with the smallest hashes.  An empty table
    gives a model that scores every text 0.5.
    """
    def vote(batches: Batches) -> Batches:
        for batch in batches:
            cast = [votes(text) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.list_(pa.int32()))], ["votes"])

    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    tally = map_batches(texts, vote, "votes array<int>").groupBy("votes").agg(F.count("*").alias("n")).collect()
    if not tally:
        return QualityModel(Labellers(0.5, np.empty((0, 2)), np.empty((0, 2))), np.zeros(FEATURES), 0.0)
    labellers = estimate_labellers(np.array([row["votes"] for row in tally]), np.array([row["n"] for row in tally], dtype=float))
    sample = text_sample(texts, sample_rows)
    target = labellers.posterior(np.array([votes(text) for text in sample]))
    ones = np.ones((len(sample), 1))
    weights, bias = fit_logistic(shape_features(sample), ones, target, FEATURES, ridge=1e-5, steps=400)
    return QualityModel(labellers, weights, float(bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """(id, ``quality``, ``kept``) for every row; texts without words, or NULL, score 0 and are not kept."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            scores = model.score(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(scores >= threshold)],
                                             [id_col, "quality", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), run,
                       f"{id_col} {kind}, quality double, kept boolean")


def drop_poor(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score under ``threshold``; rows are filtered in place, all columns unchanged."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pa.array(model.score(texts_of(batch.column(text_col))) >= threshold))

    return map_batches(docs, run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = corpus(spark, folder, "documents")
    return score_quality(docs, train_quality(docs))
