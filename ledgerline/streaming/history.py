"""Type 2 history maintained incrementally from change and master batches.

Usable change events and master rows are logged, partitioned by a hash bucket
of the entity key.  After each landed batch the versions of the keys it
touched are rebuilt from the log (deduplication, after-images against the
latest master, versions) and appended as one *build*; all other keys stay as
they are.  A marker row per touched key tells which keys a build covers, and
a key's newest build counts.  Late events need no special case: a rebuilt key
always equals its batch history.  A replayed batch replaces its own build.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import ChangeFeed, Feed
from ledgerline.operators.landing import unland
from ledgerline.plans.changes import history_rejects, once_per_event
from ledgerline.streaming import tables

BUCKET = "_bucket"
MARKER = "_marker"
BUILD = "_build"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class EntityHistory:
    """How one entity's history is derived (all pure DataFrame functions)."""

    key: str
    master_feed: Feed
    change_feed: ChangeFeed
    usable: Callable[[DataFrame], DataFrame]                  # raw change rows -> usable events
    master_silver: Callable[[DataFrame], DataFrame]           # raw master rows -> one row per key
    after_images: Callable[[DataFrame, DataFrame], DataFrame]  # (events, silver master) -> after-images
    versions: Callable[[DataFrame], DataFrame]                # after-images -> history rows
    sequence: str = "change_timestamp"


@dataclass
class IncrementalHistory:
    entity: EntityHistory
    folder: str
    buckets: int = 64

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def on_changes(self, spark: SparkSession, raw_changes: DataFrame, batch_id: int) -> None:
        """Log the batch's usable events and rebuild the keys they touch."""
        events = self.entity.usable(raw_changes).withColumn(BUCKET, bucket_of(F.col(self.entity.key), self.buckets))
        tables.write_batch(events, self.path("events"), batch_id, partition_by=[BUCKET])
        rejects = history_rejects(raw_changes, self.entity.change_feed, self.entity.sequence)
        tables.write_batch(rejects, self.path("rejected_events"), batch_id)
        self.rebuild(spark, self._touched(spark, "events", batch_id, events.schema), f"changes-{batch_id}")

    def on_master(self, spark: SparkSession, landed_master: DataFrame, batch_id: int) -> None:
        """Log the batch's master rows and rebuild their keys."""
        raw = unland(landed_master, self.entity.master_feed)
        rows = raw.withColumn(BUCKET, bucket_of(self._key(), self.buckets))
        tables.write_batch(rows, self.path("master"), batch_id, partition_by=[BUCKET])
        self.rebuild(spark, self._touched(spark, "master", batch_id, rows.schema), f"master-{batch_id}")

    def _key(self) -> Column:
        return F.btrim(F.col(self.entity.key), F.lit(" \t"))

    def _touched(self, spark: SparkSession, name: str, batch_id: int, schema) -> DataFrame:
        """Keys written by this batch, with their buckets."""
        folder = f"{self.path(name)}/{tables.BATCH_COLUMN}={batch_id}"
        written = spark.read.schema(schema).parquet(folder)
        return written.select(self._key().alias(self.entity.key), BUCKET).where(F.col(self.entity.key).isNotNull()).distinct()

    def _log(self, spark: SparkSession, name: str, touched: DataFrame, buckets: list[int]) -> DataFrame | None:
        """Logged rows of the touched keys; other buckets are not read."""
        if not tables.exists(spark, self.path(name)):
            return None
        rows = tables.read(spark, self.path(name)).where(F.col(BUCKET).isin(buckets)).withColumn("_touched", self._key())
        keys = touched.select(F.col(self.entity.key).alias("_touched"))
        return rows.join(keys, "_touched", "left_semi").drop("_touched", BUCKET, tables.BATCH_COLUMN)

    def _build(self, spark: SparkSession, source: str) -> str:
        """Name of the build of a batch: the one it has from an earlier attempt, or the next in order."""
        names = sorted(tables.partitions(spark, self.path("history"), BUILD))
        return next((name for name in names if name.endswith(f"-{source}")), f"{len(names):08}-{source}")

    def rebuild(self, spark: SparkSession, touched: DataFrame, source: str) -> None:
        """Append the versions of the touched keys as a new build."""
        buckets = sorted(row[0] for row in touched.select(BUCKET).distinct().collect())
        events = self._log(spark, "events", touched, buckets) if buckets else None
        if events is None:
            return
        master = self._log(spark, "master", touched, buckets)
        if master is None:
            master = spark.createDataFrame([], unland_schema(self.entity.master_feed))
        versions = self.entity.versions(self.entity.after_images(once_per_event(events), self.entity.master_silver(master)))
        markers = touched.select(self.entity.key, F.lit(True).alias(MARKER))
        rows = versions.withColumn(MARKER, F.lit(False)).unionByName(markers, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self.path('history')}/{BUILD}={self._build(spark, source)}")

    def table(self, spark: SparkSession) -> DataFrame:
        """The current history: of each key, the versions in its newest build."""
        rows = spark.read.parquet(self.path("history"))
        newest = rows.where(MARKER).groupBy(self.entity.key).agg(F.max(BUILD).alias(BUILD))
        return rows.where(~F.col(MARKER)).join(newest, [self.entity.key, BUILD], "left_semi").drop(MARKER, BUILD)


def unland_schema(feed: Feed) -> str:
    return ", ".join(f"`{c}` string" for c in feed.columns) + ", file_name string, landed_at timestamp"
