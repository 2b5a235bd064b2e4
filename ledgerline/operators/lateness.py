"""Late-row detection with Structured Streaming's watermark rule, in batch.

Files land one after another.  After every landing the watermark is the
greatest event time seen in earlier landings minus the allowed lateness; a
row is late when its event time is at or before the watermark in force when
its file landed.  So, for a row landed at ``a``::

    late  <=>  time <= max(time of eligible rows with landed_at < a) - delay

The running maximum is computed on a per-landing table (one row per
``landed_at``), never on rows: first per landing, then an exclusive running
maximum inside each landing day (a window partitioned by day), then across
days (one row per calendar day).  The per-landing watermarks are joined back
on ``landed_at``; that table is checked for size before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_checked

LATE_FLAG = "_late"


def landing_watermarks(df: DataFrame, time_col: str, arrival_col: str, delay_seconds: int,
                       eligible: Column | None = None) -> DataFrame:
    """One row per ``arrival_col`` value with the watermark in force at that landing."""
    t = F.col(time_col) if eligible is None else F.when(eligible, F.col(time_col))
    per_landing = df.groupBy(arrival_col).agg(F.max(t).alias("_max_time"))
    per_landing = per_landing.withColumn("_day", F.to_date(arrival_col))
    earlier_same_day = (Window.partitionBy("_day").orderBy(arrival_col)
                              .rowsBetween(Window.unboundedPreceding, -1))
    per_landing = per_landing.withColumn("_before_today", F.max("_max_time").over(earlier_same_day))
    # Calendar days are few; a running maximum over one row per day is tiny.
    per_day = per_landing.groupBy("_day").agg(F.max("_max_time").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("_day", F.max("_day_max").over(earlier_days).alias("_before_day"))
    seen = F.greatest(F.col("_before_today"), F.col("_before_day"))
    return (per_landing.join(per_day, "_day", "left")
                       .select(arrival_col, (seen - F.make_interval(secs=F.lit(delay_seconds))).alias("_watermark")))


def flag_late(df: DataFrame, time_col: str, arrival_col: str, delay_seconds: int,
              eligible: Column | None = None) -> DataFrame:
    """``df`` plus boolean ``_late`` (rows with NULL time or no watermark are never late)."""
    marks = landing_watermarks(df, time_col, arrival_col, delay_seconds, eligible)
    joined, _ = join_checked(df, marks, [arrival_col], "left")
    late = F.coalesce(F.col(time_col) <= F.col("_watermark"), F.lit(False))
    if eligible is not None:
        late = late & eligible
    return joined.withColumn(LATE_FLAG, late).drop("_watermark").select(*df.columns, LATE_FLAG)
