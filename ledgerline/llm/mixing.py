"""Mixing sources to target weights in fixed-length blocks.

The words of each source are packed end to end into blocks of fixed length.  A
source's target decides how many blocks the mixture takes from it; these slots
are drawn into output shards, so every shard gets multinomial counts of each
source, and slot ``j`` reads the block that a pseudorandom permutation of the
source's block numbers puts at ``j``.  Blocks and slots meet in a join on the
block number.  Everything derives from ids, sizes and a seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, corpus, saved

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2

# Running totals over a source are taken in this many parts, each a window of its own.
PARTS = 4096
# Multipliers of the block permutation: primes above any block count of one source, so they share no factor with it.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
SLOTS_PER_ROW = 16384


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Place every document in the word stream of its source: (id, ``tie``, source, ``size``, ``offset``), a row per input row.

    A large source is ordered in parts by a hash of the id, so no task sorts it whole.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(body).alias("tie"))
    sizes = saved(sizes.withColumn("part", F.pmod(F.xxhash64("id", "tie"), F.lit(PARTS))))
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("part_source"), F.col("part").alias("part_no"),
                         F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_offset"))
    within = Window.partitionBy("source", "part").orderBy("id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same_part = F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no"))
    return placed.join(parts, same_part).select("id", "tie", "source", "size",
                                                (F.col("part_offset") + F.col("within")).alias("offset"))


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: (source, ``source_size``, ``target``).

    Sources in code-point order, NULL last, take ``weights`` in turn and divide
    ``share`` times all words among them.  No target exceeds ``most_repeats``
    times its source; what is cut off goes to the others by weight.  That is a
    common level per unit of weight: sources are ranked by the level at which
    they are full, and each is full if the level left by those before it says so.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = totals.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))
    ranked = ranked.withColumn("full", F.lit(float(most_repeats)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    ranked = ranked.withColumn("rank", F.row_number().over(by_level))
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", left / weight_left)
    ranked = ranked.withColumn("open", F.col("level") * F.col("weight") < F.col("full"))
    level = F.min(F.when(F.col("open"), F.struct("rank", "level"))).over(everything)["level"]
    return ranked.withColumn("common", level).select(
        "source", "source_size",
        F.when(F.col("common").isNull(), F.col("full")).otherwise(
            F.least(F.col("full"), F.col("common") * F.col("weight"))).alias("target"))


def draw_slots(goals: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
               seed: int = 0) -> DataFrame:
    """Slots of the mixture: (source, ``block``, ``repeat``, ``take``, ``shard``, ``position``).

    ``take`` is the number of words read from the block's beginning: all of it, except for the
    slot that completes a target.  A source's last, shorter block stays at the end of each
    repeat; the full blocks before it are permuted.
    """
    words = F.round("target").cast("long")
    plan = goals.filter((F.col("source_size") > 0) & (words > 0)).select(
        "source", "source_size", words.alias("words"),
        F.floor(F.col("source_size") / block_words).alias("full_blocks"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        F.sum(F.ceil(words / block_words)).over(
            Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_slots"))
    plan = plan.withColumn("slots", F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(
        F.pmod("words", "source_size") / block_words))
    # one source may need most slots: rows of slot ranges are dealt out before they are opened
    ranges = plan.withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(
        (F.col("slots") - 1) / SLOTS_PER_ROW)))).repartition("source", "range")
    first = F.col("range") * SLOTS_PER_ROW
    slots = ranges.withColumn("slot", F.explode(F.sequence(
        first, F.least(first + SLOTS_PER_ROW, F.col("slots")) - 1)))
    slots = slots.withColumn("repeat", F.floor(F.col("slot") / F.col("blocks"))).withColumn(
        "index", F.pmod("slot", "blocks"))

    def drawn(*what: Column | int) -> Column:
        return F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\x00")), "repeat", *what)

    prime = F.get(F.array(*map(F.lit, PRIMES)), F.pmod(drawn(F.lit("prime")), F.lit(len(PRIMES))).cast("int"))
    shift = F.pmod(drawn(F.lit("shift")), F.greatest("full_blocks", F.lit(1)))
    permuted = F.pmod(F.col("index") * prime + shift, F.greatest("full_blocks", F.lit(1)))
    start = F.col("repeat") * F.col("source_size") + F.col("index") * block_words
    shards = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("all_slots") / shard_blocks))
    return slots.select(
        "source", F.when(F.col("index") < F.col("full_blocks"), permuted).otherwise(F.col("index")).alias("block"),
        "repeat", F.least(F.lit(block_words), F.col("words") - start).alias("take"),
        F.pmod(drawn(F.col("slot"), F.lit("shard")), shards).alias("shard"),
        drawn(F.col("slot"), F.lit("position")).alias("position"))


def fragments(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut documents at block borders: the columns of ``placed`` with ``block``, ``at`` (word of the block where the
    fragment begins), ``from_word`` (of the document) and ``n`` (words of the fragment)."""
    cut = placed.filter(F.col("size") > 0).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("offset") / block_words), F.floor((F.col("offset") + F.col("size") - 1) / block_words))))
    border = F.col("block") * block_words
    start = F.greatest(F.col("offset"), border)
    end = F.least(F.col("offset") + F.col("size"), border + block_words)
    return cut.select("*", (start - border).alias("at"), (start - F.col("offset")).alias("from_word"),
                      (end - start).alias("n"))


def read_slots(blocks: DataFrame, slots: DataFrame) -> DataFrame:
    """Join whatever is keyed by (source, ``block``) to the slots that read the block."""
    wanted = slots.select(F.col("source").alias("slot_source"), F.col("block").alias("slot_block"),
                          "repeat", "take", "shard", "position")
    same_block = F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block"))
    return blocks.join(wanted, same_block).drop("slot_source", "slot_block")


def mixed_blocks(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mixture itself: (``shard``, ``position``, ``source``, ``n_words``, ``doc_ids``, ``text``), one row per slot.

    Order rows by position within a shard to read a shard.  Words of a block are joined by single
    spaces.  Documents without words take no part; an empty table gives no rows; NULL is a source of its own.
    """
    placed = saved(packed(docs, id_col, text_col, source_col))
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("text_id"), F.xxhash64(body).alias("text_tie"), body.alias("body"))
    texts = texts.dropDuplicates(["text_id", "text_tie"])
    same_text = F.col("id").eqNullSafe(F.col("text_id")) & (F.col("tie") == F.col("text_tie"))
    words = placed.filter(F.col("size") > 0).join(texts, same_text).select(
        "id", "source", "size", "offset", F.regexp_extract_all("body", F.lit(f"({WORD})")).alias("words"))
    part = F.array_join(F.slice("words", (F.col("from_word") + 1).cast("int"), F.col("n").cast("int")), " ")
    pieces = fragments(words, block_words).select("source", "block", F.struct(
        "at", "id", "n", part.alias("text")).alias("piece"))
    blocks = pieces.groupBy("source", "block").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    read = read_slots(blocks, draw_slots(saved(targets(placed, weights, share)), block_words, seed=seed))
    used = F.filter("pieces", lambda piece: piece["at"] < F.col("take"))
    length = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n"])
    text = F.array_join(F.transform("pieces", lambda piece: piece["text"]), " ")
    return read.select("shard", "position", "source", F.least("take", length).alias("n_words"),
                       F.transform(used, lambda piece: piece["id"]).alias("doc_ids"),
                       F.when(F.col("take") >= length, text).otherwise(
                           F.call_function("substring_index", text, F.lit(" "), F.col("take").cast("int"))).alias("text"))


def words_taken(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 0) -> DataFrame:
    """What the mixture of ``mixed_blocks`` takes from each document, without building its texts.

    One row per input row: the id, ``size``, ``source_size``, ``target`` of its source, and ``taken``
    (words, repeats counted; 0 for documents without words).
    """
    placed = saved(packed(docs, id_col, text_col, source_col))
    goals = saved(targets(placed, weights, share))
    pieces = fragments(placed.select("source", "offset", "size"), block_words)
    read = read_slots(pieces, draw_slots(goals, block_words, seed=seed))
    taken = read.groupBy(F.col("source").alias("from_source"), F.col("offset").alias("from_offset")).agg(
        F.sum(F.greatest(F.lit(0).cast("long"), F.least(F.col("n"), F.col("take") - F.col("at")))).alias("taken"))
    same_place = (F.col("source").eqNullSafe(F.col("from_source")) & (F.col("offset") == F.col("from_offset"))
                  & (F.col("size") > 0))
    of_source = goals.withColumnRenamed("source", "goal_source")
    return (placed.join(taken, same_place, "left")
            .join(of_source, F.col("source").eqNullSafe(F.col("goal_source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture of all sources takes of every document."""
    return words_taken(corpus(spark, folder, "documents"))
