"""Classifiers on held-out labels, language models by hand, mixing by its totals, and the whole pipeline."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import lm_scoring, mixing, quality, toxicity
from ledgerline.llm.common import corpus


def accuracy(found, labels, flag, label):
    truth = labels.select("doc_id", F.col(label).alias("truth")).dropna()
    rows = found.join(truth, "doc_id").select(flag, "truth").collect()
    wrong = sum(bool(a) != (b == 1) for a, b in rows)
    return 1 - wrong / len(rows)


ODD = [(1, None, "a", None), (2, "", "b", None), (3, " \n ", "b", None), (None, "some words here", None, None), (4, "w " * 60000, "a", None), (4, "w " * 60000, "a", None)]
SCHEMA = "doc_id long, text string, source string, quality string"


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    docs = corpus(spark, sf001, "documents")
    found = quality.document_quality(spark, sf001)
    assert accuracy(found, corpus(spark, sf001, "labels"), "kept", "quality") > 0.97
    model, odd = quality.train_quality(docs), spark.createDataFrame(ODD, SCHEMA)
    scored = quality.score_quality(odd, model).collect()
    assert len(scored) == len(ODD) and not any(r.kept for r in scored if r.doc_id in (1, 2, 3))
    assert quality.drop_poor(odd, model).columns == odd.columns
    assert quality.score_quality(odd.limit(0), quality.train_quality(odd.limit(0))).count() == 0


def test_repetition_late_in_a_text_is_seen():
    opening = " ".join(f"word{i}" for i in range(300))
    assert quality.profile(opening).variety == 1
    assert quality.profile(opening + " one two three four" * 100).variety == 4 / 200


def test_expectation_maximisation_finds_the_bad_heuristic():
    rng = np.random.default_rng(4)
    good = rng.random(20000) < 0.8
    # the first two object to most bad texts, the third to nearly as many good ones
    votes = np.stack([np.where(rng.random(20000) < chance, 0, 1) for chance in (
        np.where(good, 0.001, 0.8), np.where(good, 0.001, 0.7), np.where(good, 0.001, 0.01))], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality.estimate_labellers(patterns, counts.astype(float))
    assert abs(found.good - 0.8) < 0.05
    assert found.on_bad[0, 0] > 0.6 and found.on_bad[1, 0] > 0.5 and found.on_bad[2, 0] < 0.1


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = corpus(spark, sf001, "documents"), corpus(spark, sf001, "labels")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    chain = toxicity.train_toxicity(docs, labels.filter(~held), ["toxic", "quality"])
    found = toxicity.score_toxicity(docs, chain)
    assert accuracy(found, labels.filter(held), "toxic", "toxic") > 0.93
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), chain).collect()
    assert len(odd) == len(ODD) and not any(r.toxic for r in odd)
    untrained = toxicity.train_toxicity(docs, labels.limit(0), ["toxic"])
    assert toxicity.score_toxicity(docs.limit(3), untrained).count() == 3


def test_language_model_losses_by_hand(spark):
    texts = [("a b a b", True), ("a b c", False), ("c c a", False), (None, True), ("", None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, in_target boolean")
    models = lm_scoring.train_models(docs)
    assert models.total.tolist() == [10, 4]
    words, pairs = {}, {}
    for column, chosen in enumerate((texts, texts[:1])):
        words[column] = Counter(w for t, _ in chosen for w in (t or "").split())
        pairs[column] = Counter(p for t, _ in chosen for p in zip((t or "").split(), (t or "").split()[1:]))
    kept = {p for p, n in pairs[0].items() if n >= 2}

    def loss(text, column):
        found, total = text.split(), sum(words[column].values())
        out = 0.0
        for before, word in zip([None, *found], found):
            alone = (words[column][word] + 1) / (total + 4)
            if before is None:
                out -= math.log(alone)
                continue
            seen = pairs[column][before, word] if (before, word) in kept else 0
            follows = seen / words[column][before] if words[column][before] else 0
            out -= math.log(0.6 * follows + 0.4 * alone)
        return out / len(found)

    scores = {r.doc_id: r for r in lm_scoring.score_texts(docs, models).collect()}
    for i in range(3):
        assert abs(scores[i].background_loss - loss(texts[i][0], 0)) < 1e-9
        assert abs(scores[i].target_loss - loss(texts[i][0], 1)) < 1e-9
    assert scores[3].difference is None and scores[4].n_words == 0
    empty = docs.limit(0)
    assert lm_scoring.score_texts(empty, lm_scoring.train_models(empty)).count() == 0


def test_corpus_scores_itself_as_its_models_do(spark, sf001):
    docs = corpus(spark, sf001, "documents").withColumn("in_target", F.pmod("doc_id", F.lit(3)) == 0)
    odd = spark.createDataFrame([(-1, None, True), (-2, "", False), (-3, "one", None)], "doc_id long, text string, in_target boolean")
    docs = docs.select("doc_id", "text", "in_target").union(odd)
    expected = {r.doc_id: r for r in lm_scoring.score_texts(docs, lm_scoring.train_models(docs)).collect()}
    found = {r.doc_id: r for r in lm_scoring.score_by_target(docs).collect()}
    assert found.keys() == expected.keys() and len(found) == docs.count()
    for doc_id, row in found.items():
        assert row.n_words == expected[doc_id].n_words
        assert (row.difference is None) == (expected[doc_id].difference is None)
        assert row.difference is None or abs(row.difference - expected[doc_id].difference) < 1e-9
    assert lm_scoring.score_by_target(docs.limit(0)).count() == 0


def test_rare_ngrams_count_in_a_large_corpus_too(spark):
    rare = spark.createDataFrame([(-1, "rare pair", True), (-2, "rare pair", True)], "doc_id long, text string, in_target boolean")
    common = spark.range(24).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 500000)").alias("text"), F.lit(False).alias("in_target"))
    docs = rare.union(common)
    scores = {r.doc_id: r for r in lm_scoring.score_texts(docs, lm_scoring.train_models(docs)).collect()}
    assert len(scores) == 26 and scores[0].n_words == 500000
    alone = (2 + 1) / (4 + 4)  # two of the target's four words; "rare", "pair", "w" and the unknown word
    expected = -(math.log(alone) + math.log(0.6 + 0.4 * alone)) / 2
    assert abs(scores[-1].target_loss - expected) < 1e-9


def test_mixture_meets_its_targets(spark):
    sources = {"a": 40, "b": 7, "c": 1, None: 60}
    rows = [(i * 100 + j, "word " * (j % 50), source) for i, (source, n) in enumerate(sources.items()) for j in range(n)]
    rows += [(-1, None, "a"), (-1, "same row twice", "b"), (-1, "same row twice", "b"), (None, "no id", "d"), (9000, "w " * 20000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    found = mixing.words_taken(docs, block_words=64).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r["size"] for r in found)
    by_target = Counter()
    for r in found:
        by_target[r.target, r.source_size] += r.taken
    assert all(abs(taken - target) <= 1 for (target, _), taken in by_target.items())
    total = sum(r["size"] for r in found)
    assert abs(sum(target for target, _ in by_target) - 1.5 * total) < 1
    assert sorted(map(str, found)) == sorted(map(str, mixing.words_taken(docs, block_words=64).collect()))
    blocks = mixing.mixed_blocks(docs.dropDuplicates(["doc_id", "text"]), block_words=64).collect()
    assert all(len(b.text.split()) == b.n_words <= 64 for b in blocks)
    assert mixing.words_taken(docs.limit(0)).count() == mixing.mixed_blocks(docs.limit(0)).count() == 0


def test_pipeline_stages_accept_odd_rows(spark, sf001):
    docs = spark.createDataFrame(ODD + [(10 + i, " ".join(f"word{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60 + i)), "a", None) for i in range(3)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0, name
        result = stage(spark, docs, sf001)
        assert name == "mix" or result.columns == docs.columns
        assert result.count() > 0


def test_pipeline_end_to_end(spark, sf001):
    blocks = corpus_pipeline.run(spark, sf001)
    assert blocks.agg(F.sum("n_words")).first()[0] > 100000
