"""Language-model scoring by cross-entropy difference (Moore and Lewis, 2010).

A target model and a background model score every document; the difference of
their losses per token says how much more the document resembles the target.
Both are interpolated bigram models over one vocabulary and one set of bigrams,
so only their counts differ.

Words and bigrams that occur at least ``LEAST_COUNT`` times enter the models,
whatever the size of the corpus; all other words share one unknown-word count.
The models grow with the corpus, so they stay a table, dealt out by hash.  To
score texts, a block of them asks that table once for each of its distinct
n-grams: a frequent n-gram costs one entry a block, not one an occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.common import Batches, chained, corpus, map_batches, saved, texts_of, word_hashes

LEAST_COUNT = 2
BIGRAM_WEIGHT = 0.6
BUCKET_BYTES = 16 << 20  # text whose n-grams one task sums
BLOCK_BYTES = 16 << 20   # text that asks for its n-grams together
ROWS_AT_ONCE = 250
KEY_BITS = 40
FLUSH_NGRAMS = 4_000_000

# Packed rows hold a megabyte or more.  Spark reads thousands of rows of a row group at once, so row groups must be small.
PACKED = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1",
          "parquet.block.size.row.check.max": "4", "compression": "zstd"}

# The two lowest bits of an n-gram's key tell whether it is a bigram and whether it was seen in the target.
BIGRAM, TARGET = np.uint64(1), np.uint64(2)


def ngram_keys(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and of the bigram ending at each word, and the offsets of the texts.

    A key has ``bits`` bits for its bucket and ``KEY_BITS`` within it.  The first word of a text has no bigram; its bigram key is 0.
    """
    hashes, offsets = word_hashes(texts)
    shift = np.uint64(64 - KEY_BITS - bits)
    words = (hashes >> shift) & ~np.uint64(3)
    pairs = np.zeros(len(hashes), dtype=np.uint64)
    if len(hashes) > 1:
        pairs[1:] = ((chained(hashes, 2) >> shift) & ~np.uint64(3)) | BIGRAM
    pairs[offsets[:-1][offsets[:-1] < len(hashes)]] = 0
    return words, pairs, offsets


def by_bucket(keys: np.ndarray) -> list[tuple[int, slice]]:
    """Buckets of the sorted ``keys``, and where each lies."""
    buckets = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
    borders = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(keys) else []
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(borders[:-1], borders[1:])]


def to_planes(numbers: np.ndarray) -> bytes:
    """Whole numbers as all their lowest bytes, then all their second ones, and so on: the high ones are mostly 0 and compress well."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return to_planes(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)


def unpack_counts(data: bytes) -> np.ndarray:
    return from_planes(data).astype(np.int64).reshape(2, -1).T


@dataclass
class LanguageModels:
    """The table ``ngrams`` holds, per bucket, sorted keys and their counts (background, target).

    Words under the threshold are in ``unknown``; ``vocabulary`` counts them as one.
    """

    ngrams: DataFrame
    bits: int
    vocabulary: int
    unknown: np.ndarray
    total: np.ndarray


@dataclass
class BlockModels:
    """The part of the models that a block of texts needs: sorted ``keys`` and their ``counts``."""

    bits: int
    vocabulary: int
    unknown: np.ndarray
    total: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def count(self, keys: np.ndarray) -> np.ndarray:
        if len(self.keys) == 0:
            return np.zeros((len(keys), 2))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys)[:, None], self.counts[at], 0.0)

    def losses(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words per text, and its mean loss per word in nats under the background and the target model."""
        words, pairs, offsets = ngram_keys(texts, self.bits)
        sizes = np.diff(offsets)
        if len(words) == 0:
            return sizes, np.full((len(texts), 2), np.nan)
        seen = self.count(words)
        alone = (np.where(seen[:, :1] > 0, seen, self.unknown) + 1) / (self.total + self.vocabulary)
        before = np.vstack([np.zeros((1, 2)), seen[:-1]])
        together = np.where(pairs[:, None] > 0, self.count(pairs), 0.0)
        follows = np.divide(together, before, out=np.zeros_like(together), where=before > 0)
        known = (pairs > 0) & (before[:, 0] > 0)
        mixed = np.where(known[:, None], BIGRAM_WEIGHT * np.minimum(follows, 1) + (1 - BIGRAM_WEIGHT) * alone, alone)
        sums = np.vstack([np.zeros((1, 2)), np.cumsum(-np.log(mixed), axis=0)])
        with np.errstate(invalid="ignore"):
            return sizes, (sums[offsets[1:]] - sums[offsets[:-1]]) / sizes[:, None]


def buckets_of(rows: DataFrame) -> int:
    """Bits that number the buckets over which the n-grams of ``rows`` are dealt."""
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(64 - KEY_BITS, max(0, int(size // BUCKET_BYTES).bit_length()))


def counted_ngrams(rows: DataFrame, bits: int) -> DataFrame:
    """How often each n-gram occurs in each ``block`` of ``rows``, packed by bucket; ``target`` marks rows of the target corpus."""
    def pack(block: int, keys: list[np.ndarray]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
        parts = by_bucket(distinct)
        return pa.RecordBatch.from_arrays([
            pa.array([bucket for bucket, _ in parts], pa.int64()), pa.array([block] * len(parts), pa.int64()),
            pa.array([pack_keys(distinct[part]) for _, part in parts], pa.binary()),
            pa.array([to_planes(counts[part]) for _, part in parts], pa.binary())], ["bucket", "block", "keys", "counts"])

    def count(batches: Batches) -> Batches:
        waiting, size, last = [], 0, None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                if size and (block != last or size >= FLUSH_NGRAMS):
                    yield pack(last, waiting)
                    waiting, size = [], 0
                part = batch.filter(pa.array(blocks == block))
                words, pairs, offsets = ngram_keys(texts_of(part.column("text")), bits)
                flags = np.repeat(np.where(part.column("target").to_numpy(zero_copy_only=False), TARGET, np.uint64(0)), np.diff(offsets))
                waiting += [words | flags, (pairs | flags)[pairs > 0]]
                size, last = size + 2 * len(words), block
        if size:
            yield pack(last, waiting)

    return map_batches(rows.select("block", "text", "target"), count, "bucket long, block long, keys binary, counts binary")


def sum_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """N-grams of a bucket that enter the models, their counts, and the sums over its words that scale the models."""
    keys, counts = _unpack(table)
    words, kept = keys & BIGRAM == 0, counts[:, 0] >= LEAST_COUNT
    return keys[kept], counts[kept], [(words & kept).sum(), *counts[words & ~kept].sum(axis=0), *counts[words].sum(axis=0)]


def answers(asked: pa.Table, keys: np.ndarray, counts: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """For each block in ``asked``, those of its n-grams that the sorted ``keys`` hold, with their counts."""
    found = []
    for block, wanted in zip(asked.column("block").to_pylist(), asked.column("keys").to_pylist()):
        wanted = np.unique(unpack_keys(wanted) & ~TARGET)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            at = at[keys[at] == wanted]
            found.append((block, pack_keys(keys[at]), to_planes(counts[at].T.ravel())))
    return found


def scaled(sums: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Vocabulary, unknown words and all words of the models, from the ``sums`` of their buckets."""
    known, *others = (x or 0 for x in sums.agg(*(F.sum(F.col("sums")[i]) for i in range(5))).first())
    return known + 1, np.array(others[:2], dtype=float), np.array(others[2:], dtype=float)


def train_models(docs: DataFrame, text_col: str = "text", target_col: str = "in_target") -> LanguageModels:
    """Count the n-grams of all ``docs``; rows where ``target_col`` is true also count for the target model."""
    rows = docs.select(F.lit(0).cast("long").alias("block"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(target_col).cast("boolean"), F.lit(False)).alias("target"))
    bits = buckets_of(rows)

    def learn(table: pa.Table) -> pa.Table:
        keys, counts, sums = sum_bucket(table)
        return pa.table({"bucket": table.column("bucket")[:1], "keys": [pack_keys(keys)],
                         "counts": [to_planes(counts.T.ravel())], "sums": [sums]})

    ngrams = saved(counted_ngrams(rows, bits).groupBy("bucket").applyInArrow(
        learn, "bucket long, keys binary, counts binary, sums array<long>"), **PACKED)
    return LanguageModels(ngrams.drop("sums"), bits, *scaled(ngrams))


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a bucket, without the target flag, and their background and target counts."""
    keys = np.concatenate([unpack_keys(part) for part in table.column("keys").to_pylist()])
    counts = np.concatenate([from_planes(part) for part in table.column("counts").to_pylist()]).astype(np.int64)
    in_target = keys & TARGET > 0
    distinct, code = np.unique(keys & ~TARGET, return_inverse=True)
    return distinct, np.stack([np.bincount(code, counts, minlength=len(distinct)),
                               np.bincount(code[in_target], counts[in_target], minlength=len(distinct))], axis=1).astype(np.int64)


def in_blocks(docs: DataFrame) -> DataFrame:
    """Store ``docs`` with a number ``block`` for each run of rows whose column ``text`` has about ``BLOCK_BYTES``."""
    def deal(batches: Batches) -> Batches:
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            ends = size + np.cumsum(lengths, dtype=np.int64)
            size = int(ends[-1]) if len(ends) else size
            yield pa.RecordBatch.from_arrays([pa.array(first + ends // BLOCK_BYTES), *batch.columns], ["block", *batch.schema.names])

    return saved(map_batches(docs, deal, StructType([StructField("block", LongType()), *docs.schema])), compression="zstd")


def score_texts(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the id, ``n_words``, ``target_loss``, ``background_loss`` (nats per word) and their ``difference``.

    The lower the difference, the more a text resembles the target.  Texts
    without words, or NULL, have NULL losses.
    """
    blocks = in_blocks(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"), F.lit(False).alias("target")))

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        rows = [] if known.num_rows == 0 else answers(
            asked, unpack_keys(known.column("keys")[0].as_py()), unpack_counts(known.column("counts")[0].as_py()))
        return _answer_table(rows)

    found = models.ngrams.groupBy("bucket").cogroup(counted_ngrams(blocks, models.bits).groupBy("bucket")).applyInArrow(
        answer, "block long, keys binary, counts binary")
    return score_blocks(blocks, found, (models.bits, models.vocabulary, models.unknown, models.total), id_col)


def score_by_target(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "in_target") -> DataFrame:
    """``score_texts`` for the very ``docs`` that train the models.

    The n-grams of each block are counted once: the task that sums a bucket for
    the models also answers every block that has n-grams in it.
    """
    blocks = in_blocks(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"),
                                   F.coalesce(F.col(target_col).cast("boolean"), F.lit(False)).alias("target")))
    bits = buckets_of(blocks)

    def learn_and_answer(table: pa.Table) -> pa.Table:
        keys, counts, sums = sum_bucket(table)
        rows = answers(table, keys, counts)
        return _answer_table([(None, None, None), *rows]).append_column("sums", pa.array([sums] + [None] * len(rows), pa.list_(pa.int64())))

    found = saved(counted_ngrams(blocks, bits).groupBy("bucket").applyInArrow(
        learn_and_answer, "block long, keys binary, counts binary, sums array<long>"), **PACKED)
    return score_blocks(blocks, found.filter("block IS NOT NULL").drop("sums"), (bits, *scaled(found)), id_col)


def _answer_table(rows: list[tuple]) -> pa.Table:
    kinds = {"block": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def score_blocks(blocks: DataFrame, found: DataFrame, scale: tuple, id_col: str) -> DataFrame:
    """Score the rows of each block with the n-grams ``found`` for it; ``scale`` holds the other fields of ``BlockModels``."""
    kind = blocks.schema[id_col].dataType.simpleString()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.concatenate([np.empty(0, np.uint64), *map(unpack_keys, answers.column("keys").to_pylist())])
        counts = np.concatenate([np.empty((0, 2), np.int64), *map(unpack_counts, answers.column("counts").to_pylist())])
        order = np.argsort(keys)
        own = BlockModels(*scale, keys[order], counts[order].astype(np.float64))
        parts = [own.losses(texts_of(batch.column("text"))) for batch in texts.to_batches(max_chunksize=ROWS_AT_ONCE)]
        sizes, losses = (np.concatenate(column) for column in zip(*parts))
        return pa.table([texts.column("id"), pa.array(sizes), *(pa.array(x, from_pandas=True) for x in (
            losses[:, 1], losses[:, 0], losses[:, 1] - losses[:, 0]))],
            names=[id_col, "n_words", "target_loss", "background_loss", "difference"])

    return blocks.select("block", F.col(id_col).alias("id"), "text").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        score, f"{id_col} {kind}, n_words long, target_loss double, background_loss double, difference double")


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles those labelled good and harmless than documents at large."""
    docs, labels = corpus(spark, folder, "documents"), corpus(spark, folder, "labels")
    wanted = labels.filter("quality = 1 AND toxic = 0").select(F.col("doc_id").alias("labelled"), F.lit(True).alias("in_target")).distinct()
    flagged = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("labelled"), "left")
    return score_by_target(flagged)
