"""Folder-backed Parquet tables written idempotently by micro-batches."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "_batch"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace the folder of micro-batch ``batch_id`` in ``table`` with ``df``.

    Rows are gathered by partition first: otherwise every task would write a file into every partition.
    """
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``table`` present in ``df`` (dynamic overwrite)."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def partitions(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of the partition ``column`` whose folders ``table`` has."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table)
    if not exists(spark, table):
        return []
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [unquote(status.getPath().getName()) for status in found]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def read(spark: SparkSession, table: str) -> DataFrame:
    """All micro-batch folders of ``table``, columns merged across batches."""
    return spark.read.option("mergeSchema", "true").parquet(table)


def _local(path: str) -> Path | None:
    parsed = urlparse(path)
    return Path(parsed.path) if parsed.scheme in ("", "file") else None


def save_json(spark: SparkSession, path: str, value) -> None:
    """Small metadata document (e.g. a table's column list), replaced atomically enough for one writer."""
    local = _local(path)
    if local is not None:
        local.parent.mkdir(parents=True, exist_ok=True)
        tmp = local.with_suffix(".tmp")
        tmp.write_text(json.dumps(value))
        tmp.replace(local)
        return
    spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str, default=None):
    local = _local(path)
    if local is not None:
        return json.loads(local.read_text()) if local.exists() else default
    if not exists(spark, path):
        return default
    return json.loads(spark.read.text(path).first().value)
