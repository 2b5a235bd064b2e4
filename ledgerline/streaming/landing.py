"""Land each new CSV file of a landing folder exactly once.

A ``binaryFile`` stream discovers new files and brings the content of small
ones; its checkpoint records which files each micro-batch took, so a stopped
job resumes where it left off.  Each micro-batch parses its files with the
header-aware CSV reader, lands them (types, rescued values, lineage) and replaces the table folder
owned by that batch - replaying a batch rewrites the same rows.

Columns first seen in a later file widen the table: the known column list is
kept next to the table and only ever grows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import Feed
from ledgerline.operators.landing import feed_landing_rules, land_feed
from ledgerline.operators.quality import rule_counts
from ledgerline.runtime import RunInfo, prepare
from ledgerline.sources.csv_landing import parse_files, split_bad_records, with_content
from ledgerline.streaming import tables

BatchHook = Callable[[SparkSession, DataFrame, int], None]

# Schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark deals files out as if opening one took as long as reading so many bytes.  At the usual 4 MB each task gets 32 files.
OPEN_COST, SMALL_FILE_COST = "spark.sql.files.openCostInBytes", str(256 << 10)


@dataclass
class LandingJob:
    """Incremental landing of one feed from ``landing_dir`` into ``table_dir``.

    ``hook`` runs after each batch is landed, with the landed rows of that
    batch - the place to update downstream tables incrementally.
    """

    feed: Feed | None
    landing_dir: str
    table_dir: str
    checkpoint_dir: str
    bad_records_dir: str | None = None
    max_files_per_trigger: int = 1000
    hook: BatchHook | None = None
    pattern: str = "*.csv"
    null_value: str = ""

    @property
    def schema_file(self) -> str:
        return f"{self.table_dir.rstrip('/')}_columns.json"

    def _land(self, spark: SparkSession, files: DataFrame, batch_id: int, run: RunInfo) -> DataFrame:
        known = tables.load_json(spark, self.schema_file, default=list(self.feed.columns) if self.feed else [])
        parsed = parse_files(files, known, bad_records=self.bad_records_dir is not None, null_value=self.null_value)
        new_columns = [c for c in parsed.columns if c not in known and c not in ("file_name", "landed_at", "_corrupt_record")]
        if new_columns:
            tables.save_json(spark, self.schema_file, known + new_columns)
        if self.bad_records_dir is not None:
            parsed = parsed.checkpoint(eager=True)
            parsed, bad = split_bad_records(parsed)
            tables.write_batch(bad, self.bad_records_dir, batch_id)
        if self.feed:
            lineage = ("file_name", "landed_at")
            extra = [c for c in parsed.columns if c not in self.feed.columns and c not in lineage]
            landed = land_feed(parsed, self.feed, run, extra=extra)
        else:
            landed = parsed
        # files are read by many tasks; few of them have rows enough for a file of their own
        tables.write_batch(landed.hint("rebalance"), self.table_dir, batch_id)
        written = spark.read.parquet(f"{self.table_dir.rstrip('/')}/{tables.BATCH_COLUMN}={batch_id}")
        if self.feed and self.feed.required:
            counts = rule_counts(written, feed_landing_rules(self.feed)).withColumn("pipeline_run_id", F.lit(run.run_id))
            tables.write_batch(counts, f"{self.table_dir.rstrip('/')}_expectations", batch_id)
        return written

    def run(self, spark: SparkSession, run: RunInfo | None = None, stop_after_batches: int | None = None) -> int:
        """Land every file not landed yet; returns the number of micro-batches run.

        ``stop_after_batches`` stops the job abruptly after that many batches
        (the remaining files are landed by the next run).
        """
        prepare(spark)
        run = run or RunInfo()
        done = {"batches": 0}

        def each(batch: DataFrame, batch_id: int) -> None:
            if batch.isEmpty():
                return
            landed = self._land(spark, batch, batch_id, run)
            if self.hook is not None:
                self.hook(spark, landed, batch_id)
            done["batches"] += 1
            if stop_after_batches is not None and done["batches"] >= stop_after_batches:
                raise _Stop()

        files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                      .option("pathGlobFilter", self.pattern)
                      .option("maxFilesPerTrigger", self.max_files_per_trigger)
                      .option("maxFileAge", "36500d")
                      .load(self.landing_dir))
        usual = spark.conf.get(OPEN_COST)
        spark.conf.set(OPEN_COST, SMALL_FILE_COST)
        query = None
        try:
            query = (with_content(files).writeStream.foreachBatch(each)
                          .option("checkpointLocation", self.checkpoint_dir)
                          .trigger(availableNow=True)
                          .start())
            query.awaitTermination()
        except Exception as exc:
            if not _is_stop(exc):
                raise
        finally:
            if query is not None:
                query.stop()
            spark.conf.set(OPEN_COST, usual)
        return done["batches"]

    def table(self, spark: SparkSession) -> DataFrame:
        return tables.read(spark, self.table_dir).drop(tables.BATCH_COLUMN)


class _Stop(Exception):
    """Raised inside a batch to stop the job abruptly (after the batch wrote)."""


def _is_stop(exc: Exception) -> bool:
    return "_Stop" in str(exc)
