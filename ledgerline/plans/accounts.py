"""Account master: cleaning, latest delivery per account, balance and status rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import ACCOUNTS
from ledgerline.functions.parse import parse_date, parse_decimal
from ledgerline.functions.text import strip
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.landing import land_feed
from ledgerline.operators.quality import reasons_all
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

ACCOUNT_STATUSES = ["ACTIVE", "DORMANT", "CLOSED"]


def raw_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACCOUNTS.table)


def clean(raw: DataFrame) -> DataFrame:
    return raw.select(
        strip("account_id").alias("account_id"),
        strip("account_number").alias("account_number"),
        strip("customer_id").alias("customer_id"),
        strip("branch_id").alias("branch_id"),
        F.initcap(strip("account_type")).alias("account_type"),
        parse_decimal("balance", 18, 2).alias("balance"),
        parse_decimal("minimum_balance", 18, 2).alias("minimum_balance"),
        parse_decimal("interest_rate", 5, 2).alias("interest_rate"),
        parse_date("opened_date").alias("opened_date"),
        F.upper(strip("account_status")).alias("account_status"),
        "file_name", "landed_at",
    )


def latest(cleaned: DataFrame) -> DataFrame:
    return keep_latest(cleaned.where(F.col("account_id").isNotNull()), ["account_id"], ["landed_at", "file_name"])


def balance_checks() -> list[tuple[Column, str]]:
    """What may be wrong with an account, as failure condition and reason."""
    return [
        (F.col("balance") < 0, "negative balance"),
        (F.col("balance").isNull(), "missing balance"),
        (~F.coalesce(F.col("account_status").isin(ACCOUNT_STATUSES), F.lit(False)), "invalid account_status"),
    ]


def quarantine_from(silver: DataFrame) -> DataFrame:
    return (silver.withColumn("quarantine_reason", reasons_all(balance_checks()))
                  .where(F.col("quarantine_reason") != "")
                  .select("account_id", "balance", "account_status", "file_name", "landed_at", "quarantine_reason"))


def bronze_account(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_accounts(spark, root), ACCOUNTS, run or RunInfo())


def silver_account(spark: SparkSession, root: str) -> DataFrame:
    return latest(clean(raw_accounts(spark, root)))


def quarantine_account(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_from(silver_account(spark, root))
