"""Joins with what was known or in force at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.history import END, START


def latest_on_or_before(rows: DataFrame, known: DataFrame, key: str, date: str, prefix: str = "known_") -> DataFrame:
    """``rows`` plus, as ``prefix + c``, each column ``c`` of the newest row of ``known`` with the same ``key`` and ``date`` on or before theirs.

    ``known`` holds one row per key and date.  The match is made once for each distinct pair of key
    and date, so a key with very many rows costs one row a date; all columns are NULL without a match.
    """
    values = [c for c in known.columns if c != key]
    wanted = rows.select(key, date).where(F.col(key).isNotNull() & F.col(date).isNotNull()).distinct()
    points = known.select(key, date, F.struct(*values).alias("_known")).unionByName(
        wanted.withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
    until_then = Window.partitionBy(key).orderBy(date)
    found = (points.withColumn("_last", F.last("_known", ignorenulls=True).over(until_then)).where("_wanted")
                   .select(key, date, *[F.col(f"_last.{c}").alias(prefix + c) for c in values]))
    return rows.join(found, [key, date], "left").select(*rows.columns, *[prefix + c for c in values])


def version_in_force(events: DataFrame, history: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    """``events`` plus ``columns`` of the version of ``key`` in force at ``time``, ``in_force`` and ``began``.

    A version holds from its start up to, but not including, its end.  ``began`` tells whether the key
    had any version by then.  Versions of a key do not overlap, so no event is repeated.
    """
    of_key = F.col(key) == F.col("_key")
    versions = history.select(F.col(key).alias("_key"), F.col(START).alias("_start"), F.col(END).alias("_end"),
                              *[F.col(c).alias(f"_version_{c}") for c in columns])
    first = versions.groupBy("_key").agg(F.min("_start").alias("_first"))
    holds = (F.col("_start") <= F.col(time)) & (F.col("_end").isNull() | (F.col(time) < F.col("_end")))
    joined = events.join(first, of_key, "left").drop("_key").join(versions, of_key & holds, "left")
    return joined.select(*events.columns, *[F.col(f"_version_{c}").alias(f"version_{c}") for c in columns],
                         F.col("_start").isNotNull().alias("in_force"),
                         F.coalesce(F.col("_first") <= F.col(time), F.lit(False)).alias("began"))
