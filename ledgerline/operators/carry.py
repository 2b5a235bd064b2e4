"""Carry values forward along an ordered sequence of partial records.

Each record may set some columns (flag ``_set_<c>`` true, value possibly
NULL) and leave the others unchanged.  The carried value of ``c`` on a row is
the value of the latest row at or before it that set ``c``.

Like ``neighbours``, the running "last set value" is computed per (key,
bucket) and completed with the state at the end of earlier buckets, which
is a tiny per-(key, bucket) table; no key is ever sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def set_flag(c: str) -> str:
    return f"_set_{c}"


def carry_forward(df: DataFrame, keys: list[str], order: list[str], bucket: Column, cols: list[str]) -> DataFrame:
    """Replace each ``c`` in ``cols`` by its carried value; drops the ``_set_`` flags."""
    b = "_bucket"
    bucketed = df.withColumn(b, bucket)
    boxed = {c: F.when(F.col(set_flag(c)), F.struct(F.col(c).alias("v"))) for c in cols}
    running = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = bucketed.select("*", *[F.last(boxed[c], ignorenulls=True).over(running).alias(f"_run_{c}") for c in cols])

    position = F.struct(*[F.col(o) for o in order])
    finals = bucketed.groupBy(*keys, b).agg(
        *[F.max_by(boxed[c], F.when(F.col(set_flag(c)), position)).alias(f"_fin_{c}") for c in cols])
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    finals = finals.select(*keys, b, *[F.last(f"_fin_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                       for c in cols])
    joined = rows.join(finals, [*keys, b], "left")
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(F.col(f"_run_{c}"), F.col(f"_carry_{c}")).getField("v").alias(c))
        elif not c.startswith("_set_"):
            out.append(F.col(c))
    return joined.select(*out)
