"""Near-duplicate detection: MinHash bands, sequential Bayesian pruning and exact confirmation.

1. Each text becomes its set of word shingles and a MinHash signature.  Texts with equal sets are
   one *class*, so copies cost nothing further.
2. Classes that agree on a band of the signature are candidates.  The number of bands follows from
   the similarity sought and the chosen probability of missing a pair.
3. Signatures of candidates are compared batch by batch.  After each batch, a pair is dropped once
   the posterior probability that it is similar enough falls below that same miss probability.
4. The remaining pairs are confirmed on the full shingle sets, and links are joined to components.

Buckets with many classes are not expanded into pairs.  Their members are compared on full sets
with the most central one.  For a member not linked to it, sizes, shared shingles and the ways in
which two members differ from the centre bound how much the two can have in common; only pairs that
pass these bounds are compared.  The bounds never fall below the true value, so no link is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, chained, corpus, map_batches, saved, texts_of, word_hashes
from ledgerline.llm.components import components

# Larger buckets are compared through their centre instead of pair by pair.
PAIRWISE = 24

# 64-bit words of a bitmap of differences.
BITMAP = 8


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``percent`` Jaccard similarity of shingles of ``words`` words.

    ``rows`` is the number of hashes in a band and ``miss`` the probability of losing a pair
    that is exactly as similar as asked for.
    """

    words: int = 5
    percent: int = 80
    rows: int = 5
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.rows)))

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle, one without words none."""
    hashes, offsets = word_hashes(texts)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        length = min(words, end - start)
        sets.append(np.unique(chained(hashes[start:end], length) + np.uint64(length)) if length
                    else np.empty(0, dtype=np.uint64))
    return sets


def minhash(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """Signature of a shingle set; long sets are taken in pieces to bound memory."""
    draw = np.random.default_rng(20240229)
    factors = draw.integers(1, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**63, hashes, dtype=np.uint64)
    lowest = np.full(hashes, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[start:start + 2048, None] * factors + shifts).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest agreeing hashes out of ``compared`` at which a pair may still be similar enough.

    With a uniform prior, the posterior after m of n agreements is Beta(m+1, n-m+1), and its
    tail above the similarity s is the probability of at most m successes in n+1 trials at s.
    """
    tail = 0.0
    for matches in range(compared + 1):
        tail += math.comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if tail >= miss:
            return matches
    return compared


def sketch(docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """(id, ``n_shingles``, ``class`` digest of the set, ``signature``, ``bands``) for every row."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(texts_of(batch.column("text")), like.words)
            signatures = [minhash(s, like.hashes) if len(s) else None for s in sets]
            bands = [None if s is None else _band_keys(s, like.rows) for s in signatures]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([None if s is None else s.tobytes() for s in signatures], pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "class", "signature", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), run,
                       f"id {kind}, n_shingles long, class binary, signature binary, bands array<long>")


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    bands = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for row in range(rows):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + bands[:, row]
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def label_near(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Label every row with its component of linked texts: id, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked when their shingle sets are at least ``like.percent`` percent similar.
    ``component_id`` is the smallest id that can be reached over links, the row's own included; that
    row is ``kept``.  Texts without words, and rows without an id, are linked with nothing and kept.
    Rows that repeat an id are one document.  Returns one row per input row; other columns are ignored.
    """
    sketches = saved(sketch(docs, like, id_col, text_col))
    classes = saved(sketches.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"),
        F.first("bands").alias("bands")))

    members = classes.select("id", "n", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("classes")).filter("classes > 1")
    members = saved(members.join(buckets, "band"))
    texts = _texts_of_classes(docs, classes, members, id_col, text_col)

    small = members.filter(F.col("classes") <= PAIRWISE).groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    pairs = small.select(F.explode(F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("pair")).select("pair.*")
    crowds = members.filter(F.col("classes") > PAIRWISE)
    if crowds.isEmpty():
        links = confirmed(pairs, classes, texts, like)
    else:
        crowd = saved(_with_shared(crowds, texts, like))
        centres = crowd.groupBy("band").agg(F.max_by("id", F.struct(F.col("shared") / F.col("n"), -F.col("id"))).alias("centre"))
        around = saved(_against_centre(crowd.join(centres, "band"), texts, like))
        stars = around.filter("linked").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
        links = confirmed(pairs.union(_beyond_centre(around, like)), classes, texts, like).union(stars)

    found = components(links)
    of_class = classes.select("class", "id").join(found, F.col("id") == F.col("node"), "left").select(
        F.col("class").alias("of_class"), F.coalesce("component", "id").alias("component"))
    linked = (F.col("class") == F.col("of_class")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    labelled = sketches.select("id", "n_shingles", "class").join(of_class, linked, "left")
    component = F.coalesce("component", "id")
    return labelled.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                           component.eqNullSafe(F.col("id")).alias("kept"))


def _texts_of_classes(docs: DataFrame, classes: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, ``text``) of the classes that share a bucket with another."""
    wanted = members.select(F.col("id").alias("wanted")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return saved(texts.join(wanted, F.col("id") == F.col("wanted"), "left_semi"))


def _with_shared(crowds: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Add ``shared``: how many shingles of a crowd member occur in another member of any crowd."""

    def shingles(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(texts_of(batch.column("text")), like.words)
            counts = np.array([len(s) for s in sets])
            rows = pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(sets)), counts))),
                pa.array(np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64))], ["id", "shingle"])
            for start in range(0, rows.num_rows, 1 << 17):
                yield rows.slice(start, 1 << 17)

    crowded = crowds.select(F.col("id").alias("wanted")).distinct()
    kind = texts.schema["id"].dataType.simpleString()
    every = map_batches(texts.join(crowded, F.col("id") == F.col("wanted"), "left_semi"), shingles,
                        f"id {kind}, shingle long")
    alone = every.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).filter("id = last")
    own = alone.groupBy("id").agg(F.count("*").alias("own"))
    return crowds.join(own, "id", "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0))).drop("own", "classes")


def _against_centre(crowd: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Compare members with their centres: ``linked``, and bitmaps of the shingles only one of the two has.

    ``missing`` marks shingles of the centre that the member lacks, ``extra`` those it has beyond the centre.
    """
    members = crowd.filter("id != centre").select("id", "centre", "n", "shared").distinct()

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            own, central = (shingle_sets(texts_of(batch.column(side)), like.words) for side in ("text", "central"))
            missing = [np.setdiff1d(c, s, assume_unique=True) for s, c in zip(own, central)]
            extra = [np.setdiff1d(s, c, assume_unique=True) for s, c in zip(own, central)]
            linked = [100 * (len(s) - len(e)) >= like.percent * (len(s) + len(m)) for s, m, e in zip(own, missing, extra)]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in ("id", "centre", "n", "shared")), pa.array(linked, pa.bool_()),
                *(pa.array([_bitmap(s) for s in side], pa.list_(pa.int64())) for side in (missing, extra))],
                ["id", "centre", "n", "shared", "linked", "missing", "extra"])

    kind = texts.schema["id"].dataType.simpleString()
    both = members.join(texts, "id").join(texts.toDF("centre", "central"), "centre")
    return map_batches(both.select("id", "centre", "n", "shared", "text", "central"), compare,
                       f"id {kind}, centre {kind}, n long, shared long, linked boolean, missing array<long>, extra array<long>")


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Mark each shingle in one of 64 * ``BITMAP`` bits."""
    bits = np.zeros(BITMAP, dtype=np.uint64)
    place = shingles % np.uint64(64 * BITMAP)
    np.bitwise_or.at(bits, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
    return bits.view(np.int64)


def _beyond_centre(around: DataFrame, like: Similarity) -> DataFrame:
    """Pairs around one centre in which one member is not linked to the centre but may be linked to the other.

    With s shared shingles of n, an intersection is at most s, so a partner has between
    t*n and s*(1+1/t)-n shingles at similarity t.  Sizes are joined in steps of 2 percent.
    A bit marked for one member alone stands for at least one shingle that the two do not share.
    """
    t = like.percent / 100

    def step(size):
        return F.floor(F.log(F.greatest(size, F.lit(1.0))) / math.log(1.02))

    def alone(one, other):
        return sum(F.bit_count(F.get(one, F.lit(i)).bitwiseAND(F.bitwise_not(F.get(other, F.lit(i))))) for i in range(BITMAP))

    lowest, highest = t * F.col("n") - 1e-6, F.col("shared") * (1 + 1 / t) - F.col("n") + 1e-6
    loose = around.filter(~F.col("linked") & (lowest <= highest)).select(
        F.col("centre").alias("of_centre"), F.col("id").alias("x"), F.col("n").alias("x_n"),
        F.col("shared").alias("x_shared"), F.col("missing").alias("x_missing"), F.col("extra").alias("x_extra"),
        F.explode(F.sequence(step(lowest), step(highest))).alias("of_step"))
    others = around.withColumn("step", step(F.col("n").cast("double")))
    overlap = F.least("shared", "x_shared",
                      F.col("n") - alone("extra", "x_extra") - alone("x_missing", "missing"),
                      F.col("x_n") - alone("x_extra", "extra") - alone("missing", "x_missing"))
    possible = 100 * overlap >= like.percent * (F.col("n") + F.col("x_n") - overlap)
    both = (F.col("centre") == F.col("of_centre")) & (F.col("step") == F.col("of_step")) & (F.col("id") != F.col("x")) & possible
    return others.join(loose, both).select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b"))


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar enough: pruned on signatures, then confirmed on full sets."""
    signatures = classes.select("id", "signature")
    compared = (pairs.distinct().join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b"))
    survivors = map_batches(compared.select("a", "b", "left", "right"), _pruner(like), _pair_schema(pairs))
    both = survivors.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return map_batches(both.select("a", "b", "left", "right"), _confirmer(like), _pair_schema(pairs))


def _pair_schema(pairs: DataFrame) -> str:
    return ", ".join(f"{name} {pairs.schema[name].dataType.simpleString()}" for name in ("a", "b"))


def _pruner(like: Similarity):
    def run(batches: Batches) -> Batches:
        batch_size = 4 * like.rows
        ends = [*range(batch_size, like.hashes, batch_size), like.hashes]
        needed = {end: fewest_matches(end, like.percent / 100, like.miss) for end in ends}
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint32).reshape(-1, like.hashes)
                           for side in ("left", "right"))
            alive, matches, start = np.arange(len(left)), np.zeros(len(left), dtype=np.int64), 0
            for end in ends:
                matches[alive] += (left[alive, start:end] == right[alive, start:end]).sum(axis=1)
                alive, start = alive[matches[alive] >= needed[end]], end
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _confirmer(like: Similarity):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            lefts = shingle_sets(texts_of(batch.column("left")), like.words)
            rights = shingle_sets(texts_of(batch.column("right")), like.words)
            linked = []
            for left, right in zip(lefts, rights):
                common = len(np.intersect1d(left, right, assume_unique=True))
                union = len(left) + len(right) - common
                linked.append(union > 0 and 100 * common >= like.percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def drop_near(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, all columns unchanged."""
    dropped = label_near(docs, like, id_col, text_col).filter("NOT kept").select(F.col(id_col).alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(dropped, F.col("id") == F.col("dropped_id"), "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by at least 85 percent of their three-word shingles, and the first of each component."""
    return label_near(corpus(spark, folder, "documents"), Similarity(words=3, percent=85))
