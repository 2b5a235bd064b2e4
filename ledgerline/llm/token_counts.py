"""Token counts through a cache keyed by content and tokenizer version.

Counting is joined to stored counts by two digests: one of the text, one of the
tokenizer file.  Only texts without a stored count are encoded, each distinct
text once, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import Batches, corpus, map_batches, texts_of
from ledgerline.runtime import checkpoint_root

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"

# The split pattern of byte-level BPE vocabularies of this family.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters and digits up to here mean the same in every Unicode version in use.
SETTLED = re.compile("[^\\u0000-\\u02af\\u2010-\\u2027\\u20ac]")


def _byte_values() -> dict[str, int]:
    """The printable stand-in of every byte in byte-level vocabularies, back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _fast_encoder(definition: dict):
    """A tiktoken encoder with the same vocabulary, or None if the definition is not plain byte-level BPE."""
    import tiktoken

    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and definition.get("normalizer") is None
             and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
             and not model.get("byte_fallback") and not model.get("ignore_merges") and not model.get("dropout")
             and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix"))
    if not plain:
        return None
    special = {token["content"] for token in definition.get("added_tokens", [])}
    back, merges = _byte_values(), [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ranks = {bytes([byte]): rank for rank, byte in enumerate(back.values())}
    for left, right in merges:
        ranks.setdefault(bytes(back[c] for c in left + right), len(ranks))
    if len(ranks) != 256 + len(merges) or len(ranks) != len(model["vocab"].keys() - special):
        return None
    return tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def counter(kind: str, data: bytes):
    """Function from a list of texts to their token counts, for a tokenizer file of ``kind`` (its extension)."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, definition = Tokenizer.from_buffer(data), json.loads(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast = _fast_encoder(definition)
    special = [token["content"] for token in definition.get("added_tokens", [])]

    def count(text: str) -> int:
        if fast and not SETTLED.search(text) and not any(token in text for token in special):
            return len(fast.encode_ordinary(text))
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    return lambda texts: [count(text) for text in texts]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token count of every whole text, from the cache at ``cache_path`` where it holds one.

    Tokens are those the tokenizer's own library gives, without begin or end
    tokens, truncation or padding; ``.json`` and ``.model`` files are read.
    New counts are appended to the cache, which is created if missing.
    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``.
    NULL and empty texts have 0 of both; repeated texts are encoded once.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        data = file.read()
    kind, version = os.path.splitext(tokenizer_path)[1], hashlib.sha256(data).hexdigest()
    shipped = spark.sparkContext.broadcast(data)

    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn("content", F.sha2("body", 256))
    _create_if_missing(spark, cache_path)
    stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    first_seen = (rows.groupBy("content").agg(F.min("body").alias("body"))  # copies combine before the shuffle
                  .join(stored.select("content"), "content", "left_anti"))

    def encode(batches: Batches) -> Batches:
        count = counter(kind, shipped.value)
        for batch in batches:
            counts = pa.array(count(texts_of(batch.column("body"))), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("content"), counts], ["content", "n_tokens"])

    (map_batches(first_seen, encode, "content string, n_tokens long")
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path))
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    sizes = rows.select("id", "content", F.octet_length("body").cast("long").alias("n_bytes"))
    return sizes.join(counts, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def _create_if_missing(spark: SparkSession, path: str) -> None:
    empty = spark.range(0).selectExpr("'' AS content", "'' AS tokenizer", "id AS n_tokens")
    empty.write.mode("append").parquet(path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and whether they exceed a 512-token window.

    Counts are kept in the table named by ``spark.ledgerline.tokenCache``; where
    that is unset, in one beside the run's checkpoints.
    """
    docs = corpus(spark, folder, "documents")
    cache = spark.conf.get("spark.ledgerline.tokenCache", None) or (
        f"{checkpoint_root(spark)}/token-counts-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
