"""Previous / next row within a key, without putting a hot key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends all rows of a key to
one task; with one customer or account holding a large share of the rows
that task holds it whole.  Here the window is partitioned by the key *and*
a coarse bucket of the ordering (for example the day), and the row that
crosses a bucket edge is fetched from a small per-(key, bucket) table:

1. ``lag``/``lead`` inside each (key, bucket);
2. the last (or first) row of every (key, bucket), as an aggregation that
   combines map-side;
3. over that table, per key, the previous (or next) non-empty bucket's row -
   one row per bucket, so even a hot key is small here;
4. join back on (key, bucket), which the rows are already partitioned by.

The order is ascending in ``order``; ``bucket`` must not decrease along it.
Keys and bucket must not be NULL (callers drop or quarantine such rows); plain
equality keeps the join on the partitioning the window already made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: list[str], order: list[str], bucket: Column, cols: list[str],
                   prefix: str, direction: str = "previous") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the value on the previous
    (``direction='previous'``) or next (``'next'``) row of the same key."""
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    shift = F.lag if direction == "previous" else F.lead
    b = "_bucket"
    bucketed = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inner = [shift(F.col(c)).over(w).alias(f"_in_{c}") for c in cols]
    rows = bucketed.select("*", *inner, shift(F.lit(1)).over(w).isNull().alias("_edge"))

    # edges come from the bucketed input, not the windowed rows, so the window runs once
    edge_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c).alias(f"_v_{c}") for c in cols])
    pick = F.max if direction == "previous" else F.min
    edges = bucketed.groupBy(*keys, b).agg(pick(edge_row).alias("_edge_row"))
    across = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(*keys, b, shift(F.col("_edge_row")).over(across).alias("_carry"))
    joined = rows.join(edges, [*keys, b], "left")
    out = [F.when(F.col("_edge"), F.col(f"_carry._v_{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c) for c in cols]
    return joined.select(*[F.col(c) for c in df.columns], *out)
