"""Exact deduplication: equal texts share a 128-bit content hash, and bytes are compared within each hash.

One aggregation per hash finds the size of the group, the id that stays, and
the smallest and largest text.  If these two differ, the hash collided and its
rows are grouped again by the text itself.  Copies combine before the shuffle,
so a text that fills a third of the table reaches a task as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, corpus, saved


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Label every row of ``docs`` with the row that stays for its text.

    Texts are equal when identical after lower-casing A-Z; a NULL text counts
    as empty.  Returns one row per input row: the id, ``keep_id`` (smallest or
    largest id of the equal texts), ``group_size``, ``kept`` and
    ``text_sha256``.  Rows that repeat an id with the same text are all marked
    kept; rows without an id stay only where no equal text has one.  An empty
    table gives an empty result; other columns are ignored.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = (docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("body"))
            .select("id", "body", content_hash(F.col("body")).alias("digest")))
    groups = saved(rows.groupBy("digest")
                   .agg(F.count("*").alias("group_size"), pick("id").alias("keep_id"),
                        F.min("body").alias("first_body"), F.max("body").alias("last_body"))
                   .select("digest", "group_size", "keep_id",
                           (F.col("first_body") != F.col("last_body")).alias("collided")))
    labelled = rows.select("id", "digest", F.sha2("body", 256).alias("text_sha256")).join(
        groups.filter(~F.col("collided")), "digest").select("id", "keep_id", "group_size", "text_sha256")
    collided = groups.filter("collided").select("digest")
    if not collided.isEmpty():
        mixed = rows.join(collided, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "body").agg(F.count("*").alias("group_size"), pick("id").alias("keep_id"))
        labelled = labelled.unionByName(mixed.join(by_text, ["digest", "body"]).select(
            "id", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")))
    return labelled.select(F.col("id").alias(id_col), "keep_id", "group_size",
                           F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    staying = (label_copies(docs, id_col, text_col, keep).filter("kept")
               .select(F.col(id_col).alias("stay_id"), F.col("text_sha256").alias("stay_text")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.sha2(ascii_lower(F.col(text_col)), 256).alias("text_key"))
    matches = F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("text_key") == F.col("stay_text"))
    return rows.join(staying, matches, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return label_copies(corpus(spark, folder, "documents"), keep="largest")
