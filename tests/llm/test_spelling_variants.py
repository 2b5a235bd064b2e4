"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from ledgerline.llm import spelling_variants
from ledgerline.llm.spelling_variants import count_words, group_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(counts, fewest, ratio):
    counts = {word: n for word, n in counts.items() if n >= fewest}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other), default=None) for word, others in near.items()}
    form = {word: other if other and counts[other] >= ratio * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("cell", [40, spelling_variants.CELL_WORDS])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 8)
    rng = random.Random(3)
    counts = {"".join(rng.choice("abcdeé一") for _ in range(rng.randrange(1, 7))): rng.choice([1, 2, 3, 20, 25, 300, 4000]) for _ in range(500)}
    counts |= {"x" * 3000: 7, "x" * 3001: 70, "noon": 5, "nonon": 5}
    rows = [*counts.items(), (None, 9), ("", 9)]
    split = [(word, part) for word, n in rows for part in (n - n // 2, n // 2)]
    found = group_variants(spark.createDataFrame(split, "word string, n long")).collect()
    assert {row.word: tuple(row)[1:] for row in found} == all_pairs(counts, 2, 10)


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Straße STRASSE-É,été", 0), (None, 0), ("", 0), ("naïveānaïve 12ab34 " * 2, 0), ("w" * 50000, 0)]
    counts = {}
    for row in count_words(spark.createDataFrame(texts, "text string, n int"), shortest=2).collect():
        counts[row.word] = counts.get(row.word, 0) + row.n
    assert counts == {"straße": 1, "strasse": 1, "été": 1, "naïve": 4, "ab": 2, "w" * 50000: 1}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
