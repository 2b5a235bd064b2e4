"""Deterministic one-row-per-key selection, written as aggregations.

Choosing a winner with ``min``/``max`` over a struct whose leading fields are
the ordering keys is an aggregation, so Spark combines rows map-side before
the shuffle: a key holding a large share of all rows is reduced on every
partition first and never lands whole in one task (a ``row_number`` window
would sort all of that key's rows in a single task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_cols(df: DataFrame, exclude: list[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def keep_earliest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row smallest in ``order`` then in the remaining columns (column order).

    Used as "earliest landed_at, then smallest file_name, then smallest remaining values".
    Output columns keep ``df``'s order.
    """
    rest = _value_cols(df, keys + order)
    winner = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row greatest in ``order``, then smallest in the remaining columns.

    Used as "latest landed_at, then greatest file_name, then smallest remaining
    values".  Two aggregations: the smallest row per (key, order values), then
    the greatest order values per key - both combine map-side.
    """
    rest = _value_cols(df, keys + order)
    per_delivery = (df.groupBy(*keys, *order)
                      .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r")))
    winner = F.max(F.struct(*[F.col(c) for c in order], F.col("_r"))).alias("_w")
    picked = per_delivery.groupBy(*keys).agg(winner)
    return picked.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_w.{c}").alias(c) for c in order],
        *[F.col(f"_w._r.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def keep_earliest_nonnull_keys(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``keep_earliest`` over rows with a key; rows with a NULL key all pass through."""
    keyed = keep_earliest(df.where(F.col(key).isNotNull()), [key], order)
    return keyed.unionByName(df.where(F.col(key).isNull()))

