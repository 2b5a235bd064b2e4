"""Periodic runs: stretches of a text in which the same words come round again and again.

A *run* is a longest stretch of words that repeats with a period at most half its length.
Every run contains, at some position, the longest Lyndon word starting there as one full
period (Bannai et al., 2017).  So each position gives two candidate periods, one for each
direction of the word order.  How far a candidate extends to the right is the longest common
extension of two suffixes; how far to the left, that of two suffixes of the reversed text.
Both are depths of lowest common ancestors in suffix trees, answered as range minima over an
Euler tour.

Suffix trees are built only where a run can be.  In a run of at least ``shortest`` words, all
words lie in word sequences of half that length that occur twice within the run; stretches
without such repeats are ruled out for a whole batch of texts at once.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, map_batches, texts_of

SHORTEST_RUN = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixTree:
    """Suffix tree of a sequence of whole numbers, built online (Ukkonen, 1995).

    ``rank`` is the place of each suffix in sorted order; the empty suffix comes first.
    """

    def __init__(self, sequence: list[int]):
        self.sequence = [*(symbol + 1 for symbol in sequence), 0]
        self.width = max(self.sequence) + 1
        self._grow()
        self._walk()

    def _grow(self) -> None:
        text, width, size = self.sequence, self.width, len(self.sequence)
        start, stop, link, suffix = [0], [0], [0], [-1]
        edges: dict[int, int] = {}
        node = edge = length = waiting = 0

        def add(first: int, last: int, of_suffix: int) -> int:
            start.append(first)
            stop.append(last)
            link.append(0)
            suffix.append(of_suffix)
            return len(start) - 1

        for end, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if length == 0:
                    edge = end
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = add(end, size, end - waiting + 1)
                    parent = node
                else:
                    span = stop[child] - start[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[start[child] + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = add(start[child], start[child] + length, -1)
                    edges[key] = parent
                    start[child] += length
                    edges[parent * width + text[start[child]]] = child
                    edges[parent * width + symbol] = add(end, size, end - waiting + 1)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = end - waiting + 1
        self.edges, self.start, self.stop, self.suffix = edges, start, stop, suffix

    def _walk(self) -> None:
        """Depths along the Euler tour, and where the tour meets each suffix."""
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        order = np.argsort(keys)
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))[order].tolist()
        first = np.searchsorted(keys[order] // self.width, np.arange(len(self.start) + 1)).tolist()
        start, stop, suffix = self.start, self.stop, self.suffix
        tour: list[int] = []
        met = [0] * len(self.sequence)
        stack = [(first[0], first[1], 0)]
        while stack:
            child, last, depth = stack.pop()
            if child == last:
                continue
            tour.append(depth)
            stack.append((child + 1, last, depth))
            child = children[child]
            below = depth + stop[child] - start[child]
            if suffix[child] >= 0:
                met[suffix[child]] = len(tour)
                tour.append(below)
            else:
                stack.append((first[child], first[child + 1], below))
        self.tour, self.met = np.array(tour), np.array(met)
        self.rank = np.empty(len(met), np.int64)
        self.rank[np.argsort(self.met)] = np.arange(len(met))
        del self.edges, self.start, self.stop, self.suffix

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``left`` and ``right``, pair by pair.

        Minima over spans of 1, 2, 4, ... are built one after another, so memory stays linear.
        """
        a, b = self.met[left], self.met[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        found = np.zeros(len(low), np.int64)
        minima = self.tour
        for step in range(int(level.max(initial=-1)) + 1):
            here = level == step
            found[here] = np.minimum(minima[low[here]], minima[high[here] - (1 << step) + 1])
            minima = np.minimum(minima[:-(1 << step)], minima[1 << step:])
        return found


def next_smaller(values: list[int]) -> np.ndarray:
    """Position of the next smaller value after each one, or the length of the list."""
    found = [len(values)] * len(values)
    open_positions: list[int] = []
    for position, value in enumerate(values):
        while open_positions and values[open_positions[-1]] > value:
            found[open_positions.pop()] = position
        open_positions.append(position)
    return np.array(found, np.int64)


def runs_of(sequence: list[int], shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs of at least ``shortest`` symbols as rows (start, length, period), sorted."""
    size = len(sequence)
    if size < 2:
        return np.empty((0, 3), np.int64)
    forward, backward = SuffixTree(sequence), SuffixTree(sequence[::-1])
    rank = forward.rank
    down, up = next_smaller(rank.tolist())[:size], next_smaller((-rank).tolist())[:size]
    here = np.concatenate([np.arange(size), np.arange(size)])
    there = np.concatenate([down, up])
    inside = there <= size
    here, there = here[inside], there[inside]
    start = here - backward.common(size - here, size - there)
    length = there + forward.common(here, there) - start
    period = there - here
    kept = length >= np.maximum(2 * period, shortest)
    return np.unique(np.stack([start, length, period], axis=1)[kept], axis=0)


def repeated_stretches(codes: np.ndarray, texts: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``codes`` that can hold runs; ``texts`` tells which text each word belongs to.

    Words outside sequences repeated within the same stretch are cut out until nothing changes.
    """
    gram = max(1, shortest // 2)
    places, stretch = np.arange(len(codes)), texts
    while True:
        if len(places) < gram:
            return []
        window = places[:len(places) - gram + 1]
        whole = stretch[:len(window)] == stretch[gram - 1:]
        hashes = stretch[:len(window)].astype(np.uint64)
        for step in range(gram):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[places[step:step + len(window)]]
        starts = np.flatnonzero(whole)
        hashes = hashes[starts]
        order = np.argsort(hashes)
        equal = hashes[order][1:] == hashes[order][:-1]
        twice = np.zeros(len(starts), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        border = np.zeros(len(places) + 1, np.int64)
        np.add.at(border, starts[twice], 1)
        np.add.at(border, starts[twice] + gram, -1)
        covered = np.cumsum(border[:-1]) > 0
        kept, old = places[covered], stretch[covered]
        new = np.cumsum((np.diff(kept, prepend=-2) > 1) | (np.diff(old, prepend=-1) != 0))
        sizes = np.bincount(new)
        long_enough = sizes[new] >= shortest
        kept, new = kept[long_enough], new[long_enough]
        if len(kept) == len(places):
            borders = np.flatnonzero(np.diff(new, prepend=-1, append=-1))
            return [(int(kept[a]), int(kept[b - 1]) + 1) for a, b in zip(borders[:-1], borders[1:])]
        places, stretch = kept, new


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST_RUN) -> DataFrame:
    """For every row the id, ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words are separated by spaces and control characters 9 to 13.  ``runs`` holds all runs of at
    least ``shortest`` words, sorted by start and period; overlapping runs of different periods
    are all listed.  ``collapsed`` keeps of each run its first period only, words joined by one
    space.  A NULL or empty text has no words and no runs.  Repeated ids are separate rows; other
    columns are ignored.  A suffix tree takes a few hundred bytes a word of the longest periodic
    stretch, whole texts included.
    """

    def search(batches: Batches) -> Batches:
        for batch in batches:
            words = [text.encode("utf-8", "surrogatepass").split() for text in texts_of(batch.column("text"))]
            sizes = np.array([len(w) for w in words], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            codes = pd.factorize(np.fromiter(chain.from_iterable(words), dtype=object, count=offsets[-1]))[0]
            of_text = np.repeat(np.arange(len(words)), sizes)
            found: dict[int, list[np.ndarray]] = {}
            for start, end in repeated_stretches(codes.astype(np.uint64), of_text, shortest):
                runs = runs_of(pd.factorize(codes[start:end])[0].tolist(), shortest)
                text = int(of_text[start])
                found.setdefault(text, []).append(runs + [start - offsets[text], 0, 0])
            runs = [[] for _ in words]
            for text, parts in found.items():
                rows = np.concatenate(parts)
                runs[text] = [dict(zip(("start", "length", "period"), row)) for row in rows.tolist()]
                border = np.zeros(len(words[text]) + 1, np.int64)
                np.add.at(border, rows[:, 0] + rows[:, 2], 1)
                np.add.at(border, rows[:, 0] + rows[:, 1], -1)
                words[text] = [words[text][i] for i in np.flatnonzero(np.cumsum(border[:-1]) == 0)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes), pa.array(runs, kind_of_runs),
                pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())], [id_col, "n_words", "runs", "collapsed"])

    kind_of_runs = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), search,
                       f"`{id_col}` {kind}, n_words long, runs {RUNS}, collapsed string")


def summarize_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text of ``find_runs``: number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first and then has the shortest period is shown;
    without runs its columns are NULL.
    """
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))).alias("longest")
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, start, period = (F.col("longest")[name] for name in ("length", "start", "period"))
    return found.select(id_col, "runs", longest, F.sha2(lines, 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        id_col, F.size(runs).cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"), (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
