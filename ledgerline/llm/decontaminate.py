"""Benchmark decontamination: find test items in documents despite small edits.

Texts are compared as sequences of lower-cased words.  An item that may differ
by at most k words is cut into k+1 pieces; by the pigeonhole principle one piece
survives any k edits unchanged, so every occurrence contains an exact piece hit.
Around each hit, Myers' bit-parallel algorithm finds the edit distance of the
whole item to the best-matching passage.

Items are taken in blocks of bounded size; each block is searched for in all documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, corpus, map_batches, texts_of

# Letters and digits of any language; punctuation, case and spacing do not tell texts apart.
# Scripts that set no spaces between words (Thai to Khmer, Chinese and Japanese) are taken letter by letter.
UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\U00020000-\U0003FFFF"
TOKEN = re.compile(f"[{UNSPACED}]|[^\\W_{UNSPACED}]+")

# Arrow types of the item ids that are not passed as text.
ID_KINDS = {"tinyint": pa.int8(), "smallint": pa.int16(), "int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}

BLOCK_CHARS = 8_000_000


@dataclass(frozen=True)
class Tolerance:
    """``edits`` is the share of an item's words that may be inserted, removed or replaced.

    Items with fewer than ``min_words`` words must occur unchanged.
    """

    edits: float = 0.15
    min_words: int = 8

    def budget(self, words: int) -> int:
        return int(self.edits * words) if words >= self.min_words else 0


def word_text(text: str) -> str:
    """Lower-cased words between single spaces, with a space at both ends."""
    return f" {' '.join(TOKEN.findall(text.lower()))} "


def pieces(words: list[str], budget: int) -> list[tuple[int, list[str]]]:
    """``words`` in ``budget`` + 1 parts of nearly equal length, each with its position."""
    borders = [len(words) * i // (budget + 1) for i in range(budget + 2)]
    return [(start, words[start:end]) for start, end in zip(borders, borders[1:])]


def closest_passage(item: list[str], window: list[str]) -> int:
    """Edit distance between ``item`` and the passage of ``window`` nearest to it (Myers, 1999).

    One bit per word of the item; each word of the window updates a whole column at once.
    """
    masks: dict[str, int] = defaultdict(int)
    for place, word in enumerate(item):
        masks[word] |= 1 << place
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls = full, 0  # where the column grows or shrinks by one from a word to the next
    distance = best = len(item)
    for word in window:
        equal = masks.get(word, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (~(diagonal | rises) & full), rises & diagonal
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down = (up << 1) & full, (down << 1) & full  # a passage may begin anywhere: the first row stays 0
        rises, falls = down | (~(diagonal | up) & full), up & diagonal
    return best


def matcher(items: list[tuple[object, str]], tolerance: Tolerance) -> Callable[[str], list[tuple[object, int]]]:
    """Function from a text to the (item id, edit distance) found in it."""
    import ahocorasick

    places: dict[str, list[tuple[int, int]]] = defaultdict(list)
    known = []
    for item_id, text in items:
        words = word_text(text).split()
        if not words:
            continue
        budget = tolerance.budget(len(words))
        for start, part in pieces(words, budget):
            places[f" {' '.join(part)} "].append((len(known), start))
        known.append((item_id, words, budget))
    if not known:
        return lambda text: []
    automaton = ahocorasick.Automaton()
    for key, value in places.items():
        automaton.add_word(key, (len(key), value))
    automaton.make_automaton()

    def search(text: str) -> list[tuple[object, int]]:
        body = word_text(text)
        hits, spaces = defaultdict(set), None
        for end, (length, found) in automaton.iter(body):
            if spaces is None:
                spaces = [match.start() for match in re.finditer(" ", body)]
            at = bisect_left(spaces, end - length + 1)  # number of the word where the piece begins
            for item, start in found:
                hits[item].add(at - start)
        if not hits:
            return []
        words, best = body.split(), {}
        for item, starts in hits.items():
            item_id, wanted, budget = known[item]
            checked = -1
            for start in sorted(starts):
                if start + len(wanted) + budget <= checked:
                    continue
                # neighbouring hits of one occurrence fall into one window
                checked = start + len(wanted) + 2 * budget
                distance = closest_passage(wanted, words[max(0, start - budget):checked])
                if distance <= budget:
                    best[item_id] = min(distance, best.get(item_id, distance))
        return sorted(best.items(), key=str)

    return search


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int = BLOCK_CHARS) -> list[DataFrame]:
    """``benchmark`` in parts of about ``block_chars`` characters, dealt by a hash of the text."""
    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text")).filter("text IS NOT NULL")
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    return [items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) for block in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance(), id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, ``item_id``, ``distance``) for every test item found in a text, ``distance`` in words.

    Items and texts that are NULL or empty match nothing; rows that repeat an
    id are searched each.  Without items or documents the result is empty.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_kind = ID_KINDS.get(kinds[1].simpleString())
    parts = []
    for block in item_blocks(benchmark, item_id_col, item_text_col):
        items = [tuple(row) for row in block.collect()]

        def run(batches: Batches, items=items) -> Batches:
            search = matcher(items, tolerance)
            for batch in batches:
                found = [(row, *leak) for row, text in enumerate(texts_of(batch.column("text"))) for leak in search(text)]
                row, item, distance = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row, pa.int64())), pa.array(item, id_kind),
                     pa.array(distance, pa.int64())], [id_col, "item_id", "distance"])

        parts.append(map_batches(rows, run, f"{id_col} {kinds[0]}, item_id {kinds[1].simpleString()}, distance long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance(), text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", telling_words: int = 4) -> DataFrame:
    """``docs`` without the documents that hold a test item; rows are filtered in place, all columns unchanged.

    An item of fewer than ``telling_words`` words ("yes", "in 1969") also stands in clean documents.
    It drops only documents that consist of it.
    """
    for block in item_blocks(benchmark, item_id_col, item_text_col):
        items = [tuple(row) for row in block.collect()]
        brief = {text for _, item in items if 0 < len((text := word_text(item)).split()) < telling_words}
        items = [(item_id, item) for item_id, item in items if word_text(item) not in brief]

        def run(batches: Batches, items=items, brief=brief) -> Batches:
            search = matcher(items, tolerance)
            for batch in batches:
                clean = [not search(text) and not (brief and word_text(text) in brief) for text in texts_of(batch.column(text_col))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = map_batches(docs, run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(corpus(spark, folder, "documents"), corpus(spark, folder, "benchmark"))
