"""What the corpus operators share: work tables, ASCII lower-casing, row selection and word arrays.

A *word* is a maximal run of characters other than space and the control characters 9 to 13;
on UTF-8 bytes that is exactly ``bytes.split()``.
"""

from __future__ import annotations

import string
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.runtime import checkpoint_root, prepare

WORD = r"[^\x20\x09-\x0D]+"

# Texts are long: batches sent to Python are bounded by bytes as well as by rows.
PYTHON_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}

# Functions of this package travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules["ledgerline.llm"])

Batches = Iterator[pa.RecordBatch]


def corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of a corpus folder, with the session set up for long texts."""
    prepare(spark)
    for key, value in PYTHON_BATCHES.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: what follows reads finished files, so a lost executor
    costs only its own tasks.
    """
    path = f"{checkpoint_root(df.sparkSession)}/work-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition; ids pass through without conversion."""
    return df.mapInArrow(function, schema)


def texts_of(column: pa.Array) -> list[str]:
    """Strings of an Arrow column, NULL as empty."""
    return [text or "" for text in column.to_pylist()]


def text_sample(texts: DataFrame, most: int) -> list[str]:
    """At most ``most`` distinct values of the column ``text``, those with the smallest hashes.

    The largest hash wanted is found first, so tasks send only the rows of the sample.
    """
    keyed = texts.select("text", F.xxhash64("text").alias("key"))
    last = keyed.select("key").distinct().orderBy("key").limit(most).agg(F.max("key")).first()[0]
    rows = keyed.filter(F.col("key") <= F.lit(last)).groupBy("key").agg(F.min("text").alias("text")).collect()
    return [row["text"] for row in sorted(rows, key=lambda row: row["key"])]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased (A-Z) words of a batch, end to end, and the offsets where each text begins."""
    words = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts]
    offsets = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) for w in words], out=offsets[1:])
    codes, distinct = pd.factorize(np.fromiter(chain.from_iterable(words), dtype=object, count=offsets[-1]))
    return hash_words(distinct)[codes], offsets


def hash_words(words: np.ndarray) -> np.ndarray:
    """Stable 64-bit hash of each word."""
    if len(words) == 0:
        return np.empty(0, dtype=np.uint64)
    return pd.util.hash_array(np.asarray(words, dtype=object), categorize=False)


def chained(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    out = hashes[: len(hashes) - length + 1].copy()
    for step in range(1, length):
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[step: len(hashes) - length + 1 + step]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))
