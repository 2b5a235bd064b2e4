"""Periodic runs against a search of every period at every word."""

import random

import numpy as np
import pytest

from ledgerline.llm.periodic_runs import find_runs, repeated_stretches, runs_of, summarize_runs


def every_run(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((*place, period) for place, period in found.items())


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_match_a_search_of_all_periods(shortest):
    rng = random.Random(shortest)
    for _ in range(600):
        letters = rng.choice([1, 2, 3, 6])
        words = [rng.randrange(letters) for _ in range(rng.randrange(45))]
        if words and rng.random() < 0.4:
            words = (words[:rng.randrange(1, 9)] * 20)[:rng.randrange(60)] + words[:3]
        expected = every_run(words, shortest)
        assert list(map(tuple, runs_of(words, shortest).tolist())) == expected
        stretches = repeated_stretches(np.array(words, np.uint64), np.zeros(len(words), np.int64), shortest)
        inside = [(a + start, length, period) for a, b in stretches
                  for start, length, period in runs_of(words[a:b], shortest).tolist()]
        assert sorted(inside) == expected


def test_texts_are_searched_whole_and_apart(spark):
    line = "one two three four "
    rows = [(1, None, 0), (2, "", 0), (3, line * 3, 0), (4, line * 3, 0), (4, "Five " + line * 3 + "six", 0), (5, "a " * 11, 0),
            (6, " \t\n", 0), (None, "b b " * 30000, 0), (7, "x y " * 8 + "z", 0), (8, "z " + line, 0), (9, line + "z", 0)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    got = sorted((str(r.doc_id), r.n_words, [tuple(run) for run in r.runs], len(r.collapsed.split(" "))) for r in found)
    assert got == sorted([
        ("1", 0, [], 1), ("2", 0, [], 1), ("3", 12, [(0, 12, 4)], 4), ("4", 12, [(0, 12, 4)], 4), ("4", 14, [(1, 12, 4)], 6),
        ("5", 11, [], 11), ("6", 0, [], 1), ("None", 30000, [(0, 30000, 1)], 1), ("7", 17, [(0, 16, 2)], 3), ("8", 5, [], 5),
        ("9", 5, [], 5)])


def test_summary_shows_the_longest_run(spark):
    text = "a " * 12 + "b " + "c d " * 8
    longest, none = summarize_runs(find_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert longest[1:6] == (2, 13, 16, 2, 8000) and none[1:6] == (0, None, None, None, None)


def test_no_texts(spark):
    assert summarize_runs(find_runs(spark.createDataFrame([], "doc_id string, text string"))).count() == 0
