"""Branch lookup: cleaning, exclusive valid/quarantine split and branch performance."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import BRANCHES
from ledgerline.functions.text import blank_to_null
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.landing import land_feed
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

UPPER_COLUMNS = ["branch_code", "ifsc_code", "zone", "status"]
CAPITALISED_COLUMNS = ["bank_name", "city", "state", "country"]


def raw_branches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BRANCHES.table)


def clean(raw: DataFrame) -> DataFrame:
    def shaped(c):
        v = blank_to_null(c)
        if c in UPPER_COLUMNS:
            return F.upper(v)
        if c in CAPITALISED_COLUMNS:
            return F.initcap(v)
        return v
    return raw.select(*[shaped(c).alias(c) for c in BRANCHES.columns], "file_name", "landed_at")


def is_valid():
    return F.col("branch_id").isNotNull() & F.col("branch_code").isNotNull()


def latest_valid(cleaned: DataFrame, clock: _dt.datetime) -> DataFrame:
    silver = keep_latest(cleaned.where(is_valid()), ["branch_id"], ["landed_at", "file_name"])
    return silver.withColumn("silver_processed_timestamp", F.lit(clock).cast("timestamp"))


def quarantined(cleaned: DataFrame, clock: _dt.datetime) -> DataFrame:
    reason = F.when(F.col("branch_id").isNull(), "Missing branch_id").otherwise("Missing branch_code")
    return (cleaned.where(~is_valid())
                   .withColumn("quarantine_reason", reason)
                   .withColumn("quarantine_timestamp", F.lit(clock).cast("timestamp")))


def performance(silver: DataFrame) -> DataFrame:
    status = F.col("status")
    distinct_if = lambda cond, c: F.count_distinct(F.when(cond, F.col(c)))
    grouped = (silver.groupBy(F.col("state").alias("branch_state"), F.col("zone").alias("branch_zone"),
                              status.alias("branch_status"))
                     .agg(F.count_distinct("branch_id").alias("total_branches"),
                          F.count_distinct("city").alias("total_cities"),
                          F.count_distinct("branch_code").alias("unique_branch_codes"),
                          F.count_distinct("ifsc_code").alias("unique_ifsc_codes"),
                          distinct_if(status == "ACTIVE", "branch_id").alias("active_branches"),
                          distinct_if(status == "INACTIVE", "branch_id").alias("inactive_branches")))
    pct = lambda c: F.when(F.col("total_branches") > 0, F.col(c) / F.col("total_branches") * 100).otherwise(F.lit(0.0))
    return grouped.select(
        "branch_state", "branch_zone", "branch_status",
        *[F.col(c).cast("bigint") for c in ["total_branches", "total_cities", "unique_branch_codes",
                                            "unique_ifsc_codes", "active_branches", "inactive_branches"]],
        F.col("active_branches").cast("bigint").alias("operational_branches"),
        pct("active_branches").alias("active_branch_percentage"),
        pct("inactive_branches").alias("inactive_branch_percentage"),
        pct("active_branches").alias("operational_branch_percentage"),
        pct("active_branches").alias("branch_performance_percentage"),
    )


def bronze_branch(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_branches(spark, root), BRANCHES, run or RunInfo())


def silver_branch(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return latest_valid(clean(raw_branches(spark, root)), (run or RunInfo()).clock)


def quarantine_branch(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return quarantined(clean(raw_branches(spark, root)), (run or RunInfo()).clock)


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance(silver_branch(spark, root))
