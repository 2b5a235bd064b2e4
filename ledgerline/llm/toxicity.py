"""Toxicity by a classifier chain.

Categories are predicted one after another; the probability of each earlier
category is an input of the later models.  In training those probabilities are
out-of-fold predictions, so later models learn from inputs as uncertain as the
ones they will see.

Features are whether a text contains a word or a word beginning, which catches
inflected forms.  Only features that tell the categories apart are kept.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, corpus, hash_words, map_batches, texts_of
from ledgerline.llm.linear import Sparse, fit_logistic, sigmoid

FOLDS = 5
MOST_FEATURES = 4096
SAMPLE_ROWS = 8000  # labelled documents the chain is trained on
RIDGE = 1e-5
LEAST_Z = 2.0
LEAST_LIFT = 3.0
BEGINNINGS = (4, 5, 6)
SLICE = 250  # texts whose features are held at a time

# punctuation separates words, A-Z are lower-cased
_WORDS = bytes.maketrans(string.punctuation.encode() + string.ascii_uppercase.encode(),
                         b" " * len(string.punctuation) + string.ascii_lowercase.encode())


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, 64-bit feature) pairs: the words of each text, their beginnings, and how much of it is symbols."""
    words, rows = [], []
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        found = set(data.translate(_WORDS).split())
        symbols = 1 - len(data.translate(None, string.punctuation.encode())) / max(1, len(data))
        found.add(b"=symbols" if symbols > 0.1 else b"=prose")
        words.extend(found)
        rows.extend([row] * len(found))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    rows = np.array(rows, dtype=np.int64)
    forms = [distinct, *(np.array([b"%d:" % n + word[:n] for word in distinct], dtype=object) for n in BEGINNINGS)]
    return np.tile(rows, len(forms)), np.concatenate([hash_words(form)[codes] for form in forms])


def in_slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``word_features`` of ``SLICE`` texts at a time, rows numbered through."""
    for start in range(0, len(texts), SLICE):
        rows, hashes = word_features(texts[start:start + SLICE])
        yield rows + start, hashes


@dataclass
class ToxicityChain:
    """Models of all categories in order; ``features`` are the sorted hashes of the features in use."""

    categories: list[str]
    features: np.ndarray
    models: list[tuple[np.ndarray, np.ndarray]]

    def entries(self, texts: list[str]) -> Sparse:
        """Features in use of each text, scaled to length one: a single telling word counts in full."""
        width, found = max(1, len(self.features)), [np.empty(0, dtype=np.int64)]
        for rows, hashes in in_slices(texts) if len(self.features) else ():
            at = np.minimum(np.searchsorted(self.features, hashes), width - 1)
            known = self.features[at] == hashes
            found.append(np.unique(rows[known] * width + at[known]))
        pairs = np.concatenate(found)
        row = pairs // width
        return Sparse(len(texts), row, pairs % width, 1 / np.sqrt(np.bincount(row, minlength=len(texts))[row]))

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of each category (columns) for each text."""
        data, scores = self.entries(texts), np.empty((len(texts), 0))
        for weights, more in self.models:
            scores = np.column_stack([scores, predict(data, scores, weights, more)])
        return scores


def predict(data: Sparse, earlier: np.ndarray, weights: np.ndarray, more: np.ndarray) -> np.ndarray:
    return sigmoid(data.times(weights) + _inputs(earlier) @ more)


def _inputs(earlier: np.ndarray) -> np.ndarray:
    """Columns beside the word features: a constant and the probabilities of earlier categories."""
    return np.column_stack([np.ones(len(earlier)), earlier])


def telling_features(texts: list[str], target: np.ndarray, most: int = MOST_FEATURES) -> np.ndarray:
    """The features most strongly associated with any category, by the two-proportion z score.

    A feature must occur in at least three documents of the category, and its
    documents must belong to it ``LEAST_LIFT`` times as often as others do.
    """
    distinct, counts = np.empty(0, dtype=np.uint64), np.empty((0, 1 + target.shape[1]))
    for rows, hashes in in_slices(texts):
        new, code = np.unique(hashes, return_inverse=True)
        seen = np.unique(code.astype(np.int64) * len(target) + rows)
        feature, row = seen // len(target), seen % len(target)
        more = np.column_stack([np.bincount(feature, weight[row], minlength=len(new))
                                for weight in (np.ones(len(target)), *target.T)])
        distinct, code = np.unique(np.concatenate([distinct, new]), return_inverse=True)
        counts = np.column_stack([np.bincount(code, column, minlength=len(distinct))
                                  for column in np.concatenate([counts, more]).T])
    holders, best = counts[:, 0], np.zeros(len(distinct))
    for wanted, inside in zip(target.T, counts[:, 1:].T):
        positives = max(1.0, wanted.sum())
        share = holders / len(target)
        lift = inside / positives - (holders - inside) / max(1.0, len(target) - positives)
        z = lift / np.sqrt(np.maximum(share * (1 - share), 1e-9) / positives)
        usual = inside * len(target) < LEAST_LIFT * positives * holders
        best = np.maximum(best, np.where((inside < 3) | usual, 0, z))
    ranked = np.argsort(-best, kind="stable")[:most]
    return np.sort(distinct[ranked[best[ranked] > LEAST_Z]])


def fit_chain(texts: list[str], labels: np.ndarray, categories: list[str], folds: int = FOLDS) -> ToxicityChain:
    """Train a chain on labelled texts; ``labels`` has a 0/1 column for each category, in chain order."""
    chain = ToxicityChain(categories, telling_features(texts, labels.astype(float)), [])
    data, width = chain.entries(texts), max(1, len(chain.features))
    fold, earlier = np.arange(len(texts)) % folds, np.empty((len(texts), 0))
    for target in labels.T.astype(float):
        unseen = np.zeros(len(texts))
        for part in range(folds):
            held = fold == part
            model = fit_logistic(data.take(~held), _inputs(earlier[~held]), target[~held], width, RIDGE)
            unseen[held] = predict(data.take(held), earlier[held], *model)
        chain.models.append(fit_logistic(data, _inputs(earlier), target, width, RIDGE))
        earlier = np.column_stack([earlier, unseen])
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Train on at most ``sample_rows`` labelled documents, those with the smallest hashes of their id.

    Labels that are NULL, and labels of documents that do not exist, are not used.
    """
    usable = labels.select(F.col(id_col).alias("labelled"), *categories).dropna().dropDuplicates(["labelled"])
    chosen = usable.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled")).select("text", "id", *categories).collect()  # bounded by sample_rows
    rows.sort(key=lambda row: (str(row["id"]), row["text"]))
    target = np.array([[float(row[c] > 0) for c in categories] for row in rows]).reshape(-1, len(categories))
    return fit_chain([row["text"] for row in rows], target, categories)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """For every row the id, a probability ``p_<category>`` and a flag for each category.  NULL counts as empty."""
    names = [id_col, *(f"p_{c}" for c in chain.categories), *chain.categories]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            scores = chain.score(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, scores.T), *map(pa.array, scores.T >= threshold)], names)

    kinds = [docs.schema[id_col].dataType.simpleString(), *["double"] * len(chain.categories), *["boolean"] * len(chain.categories)]
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), run,
                       ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: abusive at all, and abusive junk, learned from the labelled ones."""
    docs, labels = corpus(spark, folder, "documents"), corpus(spark, folder, "labels")
    junk = (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk")
    chain = train_toxicity(docs, labels.select("doc_id", "toxic", junk), ["toxic", "toxic_junk"])
    return score_toxicity(docs, chain)
