"""Spelling variants: rare words that are one edit away from a much more frequent word.

Every word is a point that counts its letters.  One inserted, deleted or replaced letter moves
that point by at most two steps: at most one letter up and one down.  Words are therefore kept
in k-d trees, one for each length, and searched in the tree of their own length and in that of
the next; boxes out of reach are skipped.  Words within reach are compared letter by letter.

The upper levels of the trees deal words out to tasks.  They are built from a sample, which
decides how evenly work is spread and nothing else: every word is stored in the one cell whose
box holds it, and sent to all other cells in reach.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, map_batches, saved, texts_of

SHORTEST_WORD = 7
FEWEST = 2
RATIO = 10            # how much more frequent the form of a variant is
SAMPLE_WORDS = 100_000
CELL_WORDS = 16_384   # words a task searches at once
LEAF_WORDS = 128
DIMENSIONS = 32       # letters count modulo 32, which never moves words further apart
WORDS_AT_ONCE = 1_000_000

# Latin-1 bytes: A-Z in lower case, other letters (from U+00C0 on) as they are, a space for the rest.
LETTERS = bytes(ord(chr(i).lower()) if chr(i) in string.ascii_letters else i if i >= 0xC0 else 32 for i in range(256))


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST_WORD) -> DataFrame:
    """(``word``, ``n``) for words of at least ``shortest`` letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.

    Counts are summed over many texts, not over all: a word has a row for each part of the table.
    NULL and empty texts have no words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Batches) -> Batches:
        long_word = re.compile(rb"[^ ]{%d,}" % shortest)
        counts: Counter = Counter()
        for batch in batches:
            letters = "\n".join(texts_of(batch.column("text"))).encode("latin-1", "replace").translate(LETTERS)
            counts.update(long_word.findall(letters))
            if len(counts) >= WORDS_AT_ONCE:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return map_batches(docs.select(F.col(text_col).cast("string").alias("text")), count, "word string, n long")


class Words:
    """Words of one length: their letters, letter counts, and these counts up to two packed into 64 bits."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.letters = codes.reshape(len(words), -1)
        places = np.arange(len(words))[:, None] * DIMENSIONS + self.letters % DIMENSIONS
        self.counts = np.bincount(places.ravel(), minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS)
        bits = np.uint64(1) << np.arange(0, 2 * DIMENSIONS, 2, dtype=np.uint64)
        self.mask = ((self.counts > 0) * bits + (self.counts > 1) * (bits << np.uint64(1))).sum(axis=1, dtype=np.uint64)


class KdTree:
    """K-d tree over rows of letter counts; leaves hold about ``leaf`` rows, or more where rows are equal."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.nodes: list[tuple] = []
        self.leaves: list[np.ndarray] = []
        unbounded = [(-1, np.iinfo(np.int64).max)] * DIMENSIONS
        self._build(counts, np.arange(len(counts)), leaf, unbounded)
        self.home = np.empty(len(counts), np.int64)
        for number, rows in enumerate(self.leaves):
            self.home[rows] = number

    def _build(self, counts: np.ndarray, rows: np.ndarray, leaf: int, box: list[tuple[int, int]]) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        if len(rows) > leaf:
            own = counts[rows]
            cuts = np.median(own, axis=0).astype(np.int64) - np.array([[0], [1]])
            balance = np.abs((own <= cuts[:, None]).mean(axis=1) - 0.5)
            side, dimension = np.unravel_index(balance.argmin(), balance.shape)
            if balance[side, dimension] < 0.5:
                cut, (low, high) = int(cuts[side, dimension]), box[dimension]
                below = own[:, dimension] <= cut
                parts = []
                for chosen, bounds in ((below, (low, cut)), (~below, (cut + 1, high))):
                    parts.append(self._build(counts, rows[chosen], leaf, [*box[:dimension], bounds, *box[dimension + 1:]]))
                self.nodes[at] = (int(dimension), cut, low, high, *parts)
                return at
        self.nodes[at] = (len(self.leaves),)
        self.leaves.append(rows)
        return at

    def reach(self, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that get into its box by at most ``up`` more and ``down`` fewer letters."""
        none = np.zeros(len(counts), np.int64)
        stack = [(0, np.arange(len(counts)), none, none)]
        while stack:
            node, rows, more, fewer = stack.pop()
            if len(rows) == 0:
                continue
            if len(self.nodes[node]) == 1:
                yield self.nodes[node][0], rows
                continue
            dimension, cut, low, high, left, right = self.nodes[node]
            own = counts[rows, dimension]
            lower = fewer + np.maximum(own - cut, 0) - np.maximum(own - high, 0)
            higher = more + np.maximum(cut + 1 - own, 0) - np.maximum(low - own, 0)
            for child, kept, gaps in ((left, lower <= down, (more, lower)), (right, higher <= up, (higher, fewer))):
                stack.append((child, rows[kept], gaps[0][kept], gaps[1][kept]))


def near_pairs(stored: Words, tree: KdTree, asked: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``asked`` and ``stored`` of words one edit apart; asked words are as long as the stored ones or one letter shorter.

    If the stored words are asked for each other, every pair is found once.
    """
    shorter = stored.letters.shape[1] - asked.letters.shape[1]
    steps = np.uint8(2 - shorter)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for leaf, rows in tree.reach(asked.counts, up=1, down=1 - shorter):
        members = tree.leaves[leaf]
        if asked is stored:
            rows = rows[tree.home[rows] <= leaf]
        for start in range(0, len(rows), max(1, (1 << 21) // len(members))):
            some = rows[start:start + max(1, (1 << 21) // len(members))]
            a, b = np.nonzero(np.bitwise_count(asked.mask[some, None] ^ stored.mask[members]) <= steps)
            a, b = some[a], members[b]
            left, right = asked.letters[a], stored.letters[b]
            if shorter:
                length = left.shape[1]
                after, before = left != right[:, :-1], left != right[:, 1:]
                first = np.where(after.any(axis=1), after.argmax(axis=1), length)
                last = np.where(before.any(axis=1), length - 1 - before[:, ::-1].argmax(axis=1), -1)
                near = last < first
            else:
                near = (left != right).sum(axis=1) == 1
            if asked is stored:
                near &= (tree.home[a] < leaf) | (a < b)
            found.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return a, b


def search_cell(table: pa.Table) -> pa.Table:
    """Near words among those stored in a cell, and between them and the words sent to it.

    Returns for each word with near ones their number, and the most frequent of them.
    """
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words, role = np.array(table.column("word").to_pylist(), dtype=object), table.column("role").to_numpy()
    home = np.flatnonzero(role == 0)
    ones, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(home):
        stored = Words(words[home].tolist())
        tree = KdTree(stored.counts, LEAF_WORDS)
        for kind in range(3):
            sent = np.flatnonzero(role == kind)
            if len(sent):
                a, b = near_pairs(stored, tree, Words(words[sent].tolist()) if kind else stored)
                ones += [sent[a], home[b]]
                others += [home[b], sent[a]]
    one, other = np.concatenate(ones), np.concatenate(others)
    best = np.full(len(words), len(words))
    np.minimum.at(best, one, other)
    has = np.flatnonzero(best < len(words))
    return pa.table({"word": pa.array(words[has], pa.string()), "n_near": np.bincount(one, minlength=len(words))[has],
                     "near": pa.array(words[best[has]], pa.string()), "near_n": table.column("n").take(pa.array(best[has]))})


def to_cells(words: DataFrame, trees: dict[int, KdTree]) -> DataFrame:
    """Send each word to the cell that stores it (role 0) and to all others in reach.

    Of two cells of the same length, the later one is asked (role 1); cells of the next length are asked with role 2.
    """
    everything = KdTree(np.empty((0, DIMENSIONS), np.int64), 1)

    def deal(batches: Batches) -> Batches:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), dtype=object)
            lengths = np.array([len(word) for word in words], np.int64)
            rows, cells, roles = [], [], []
            for length in np.unique(lengths).tolist():
                here = np.flatnonzero(lengths == length)
                counts = Words(words[here].tolist()).counts
                home = np.empty(len(here), np.int64)
                for leaf, found in trees.get(length, everything).reach(counts, 0, 0):
                    home[found] = leaf
                sent = [(home, np.arange(len(here)), 0, length)]
                for leaf, found in trees.get(length, everything).reach(counts, 1, 1):
                    found = found[home[found] < leaf]
                    sent.append((np.full(len(found), leaf), found, 1, length))
                for leaf, found in trees.get(length + 1, everything).reach(counts, 1, 0):
                    sent.append((np.full(len(found), leaf), found, 2, length + 1))
                for leaf, found, role, size in sent:
                    rows.append(here[found])
                    cells.append((size << 20) + leaf)
                    roles.append(np.full(len(found), role))
            if rows:
                order = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), batch.column("word").take(order), batch.column("n").take(order),
                                                  pa.array(np.concatenate(roles))], ["cell", "word", "n", "role"])

    return map_batches(words.select("word", "n"), deal, "cell long, word string, n long, role long")


def grow_trees(words: DataFrame) -> dict[int, KdTree]:
    """The upper levels of the tree of each word length, from a sample of about ``SAMPLE_WORDS``."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    by_length: dict[int, list[str]] = {}
    for (word,) in words.select("word").sample(share, seed=11).collect():
        by_length.setdefault(len(word), []).append(word)
    return {length: KdTree(Words(some).counts, max(8, int(CELL_WORDS * share))) for length, some in by_length.items()}


def follow(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where the forms (``word``, ``form``) lead in the end.

    A form is more frequent than its word, so there are no circles; each round doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.filter("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.drop("moved").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return roots.drop("moved")


def group_variants(counts: DataFrame, fewest: int = FEWEST, ratio: float = RATIO) -> DataFrame:
    """For every word seen at least ``fewest`` times: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``counts`` holds ``word`` and ``n``; rows of one word are added up, and NULL or empty words
    ignored.  ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them (of
    equally frequent ones the first in code-point order) if it is at least ``ratio`` times as
    frequent as the word, else NULL.  ``root`` follows forms to the last one.
    """
    words = saved(counts.filter("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") >= fewest))
    trees = grow_trees(words)
    cells = max(1, sum(len(tree.leaves) for tree in trees.values()))
    found = to_cells(words, trees).repartition(cells, "cell").groupBy("cell").applyInArrow(
        search_cell, "word string, n_near long, near string, near_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    joined = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")))
    roots = follow(joined.filter("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
