"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest small side (rows) that is broadcast; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def join_checked(big: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "left",
                 row_limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is proven small.

    ``small`` is materialised in the checkpoint folder and counted; at most
    ``row_limit`` rows it is broadcast, otherwise the join is left to the
    planner (shuffle join, with adaptive execution splitting skewed keys).
    Returns the joined frame and the materialised small side.
    """
    small = materialize(small)
    side = F.broadcast(small) if small.count() <= row_limit else small
    return big.join(side, on, how), small
