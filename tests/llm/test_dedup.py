"""Exact and near deduplication against brute force, on rows built here."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.exact_dedup import drop_copies, label_copies
from ledgerline.llm.near_dedup import PAIRWISE, Similarity, drop_near, fewest_matches, label_near

SCHEMA = "doc_id long, text string, keep_id string"  # keep_id clashes with a name of the result


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, "Same Text"), (4, "same text"), (5, "sÄme"), (6, "säme"), (3, "Same Text"), (None, "alone"),
       (None, "same text"), (7, "long " * 30000)]


def test_copies_are_equal_up_to_ascii_case(spark):
    rows = [tuple(r)[:4] for r in label_copies(table(spark, ODD), keep="largest").collect()]
    assert sorted(rows, key=str) == sorted([
        (1, 2, 2, False), (2, 2, 2, True), (3, 4, 4, False), (3, 4, 4, False), (4, 4, 4, True), (None, 4, 4, False),
        (5, 5, 1, True), (6, 6, 1, True), (None, None, 1, True), (7, 7, 1, True)], key=str)


def test_hash_collisions_do_not_join_texts(spark):
    docs = table(spark, ODD)
    weak = label_copies(docs, content_hash=lambda text: F.char_length(text).cast("string"))
    assert sorted(map(str, weak.collect())) == sorted(map(str, label_copies(docs).collect()))


def test_one_row_of_each_text_stays_with_its_columns(spark):
    kept = drop_copies(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "keep_id"]
    assert sorted((str(r.doc_id) for r in kept.collect())) == ["1", "3", "5", "6", "7", "None"]


def test_empty_table(spark):
    empty = table(spark, [])
    assert label_copies(empty).count() == drop_copies(empty).count() == label_near(empty).count() == drop_near(empty).count() == 0


def brute_force(texts, words, percent):
    """Shingle count and component of every document, comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    smallest = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: (len(sets[i]), smallest[i]) for i in texts}


def edited(words, changes, rng):
    words = list(words)
    for place in rng.sample(range(len(words)), changes):
        words[place] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_copies_match_brute_force(spark, words, percent):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {1000: None, 1001: "", 1002: "two words", 1003: "Two WORDS", 1004: " \x1c ", 1005: "same " * 50}
    # one crowd larger than the pairwise limit, with members around the threshold, and some small groups
    for group, size in enumerate([3 * PAIRWISE, 4, 3, 2, 1]):
        base = rng.choices(vocabulary, k=200)
        for member in range(size):
            texts[group * 100 + member] = edited(base, rng.randrange(0, 12), rng)
        if group == 0:
            # a family inside the crowd: too far from most members, close to each other
            cousin = edited(base, 9, rng).split()
            texts |= {900 + member: edited(cousin, rng.randrange(0, 4), rng) for member in range(12)}
    docs = table(spark, list(texts.items()))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in label_near(docs, Similarity(words=words, percent=percent)).collect()}
    assert found == brute_force(texts, words, percent)
    kept = {r.doc_id for r in drop_near(docs, Similarity(words=words, percent=percent)).collect()}
    assert kept == {i for i, (_, component) in found.items() if component == i}


def test_pruning_keeps_pairs_at_the_threshold():
    # of pairs exactly as similar as asked, about one in a million may be lost at each step
    assert fewest_matches(20, 0.85, 1e-6) <= 8
    assert fewest_matches(120, 0.85, 1e-6) > 70
    assert fewest_matches(20, 0.85, 0.5) > fewest_matches(20, 0.85, 1e-6)


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)}
