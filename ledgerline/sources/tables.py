"""Read landing tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.runtime import prepare


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table ``table`` stored as ``<root>/<table>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
