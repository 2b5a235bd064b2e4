"""Transaction domain: landing, cleaning, validation, late and repeated rows,
daily summary and transaction alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.feeds import TRANSACTIONS
from ledgerline.functions.money import mean_half_up
from ledgerline.functions.parse import parse_boolean, parse_decimal, parse_timestamp
from ledgerline.functions.text import strip
from ledgerline.operators.dedup import keep_earliest, keep_earliest_nonnull_keys
from ledgerline.operators.joins import join_checked
from ledgerline.operators.landing import land_feed
from ledgerline.operators.lateness import LATE_FLAG, flag_late, landing_watermarks
from ledgerline.operators.quality import all_pass, passes, reasons_all, rule_counts
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

# Allowed lateness of a transaction behind the newest time already landed.
LATENESS_SECONDS = 10 * 60

# Valid transaction types and outcome statuses.
TRANSACTION_TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER", "UPI", "ATM"]
TRANSACTION_STATUSES = ["SUCCESS", "FAILED"]

# A withdrawal above this amount raises an alert.
LARGE_WITHDRAWAL_LIMIT = 200000
# Velocity alert: this many transactions of one account within the window.
VELOCITY_COUNT = 20
VELOCITY_WINDOW_SECONDS = 60

CLEAN_COLUMNS = TRANSACTIONS.columns + ["file_name", "landed_at"]


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRANSACTIONS.table)


def clean(raw: DataFrame) -> DataFrame:
    """Trim ids, upper-case codes, parse amounts, flag and time."""
    return raw.select(
        strip("transaction_id").alias("transaction_id"),
        strip("account_id").alias("account_id"),
        strip("customer_id").alias("customer_id"),
        parse_timestamp("transaction_timestamp").alias("transaction_timestamp"),
        F.upper(strip("transaction_type")).alias("transaction_type"),
        parse_decimal("amount", 18, 2).alias("amount"),
        F.col("currency"),
        F.col("merchant_id"),
        F.upper(strip("channel")).alias("channel"),
        F.col("branch_id"),
        F.upper(strip("transaction_status")).alias("transaction_status"),
        parse_decimal("balance_after_transaction", 18, 2).alias("balance_after_transaction"),
        parse_boolean("fraud_flag").alias("fraud_flag"),
        F.col("file_name"),
        F.col("landed_at"),
    )


def rules() -> list[tuple[str, Column]]:
    """Validity rules of a cleaned transaction, with their expectation names."""
    return [
        ("transaction_id_not_null", F.col("transaction_id").isNotNull()),
        ("account_id_not_null", F.col("account_id").isNotNull()),
        ("customer_id_not_null", F.col("customer_id").isNotNull()),
        ("transaction_timestamp_not_null", F.col("transaction_timestamp").isNotNull()),
        ("amount_positive", F.col("amount") > 0),
        ("transaction_type_valid", F.col("transaction_type").isin(TRANSACTION_TYPES)),
        ("status_valid", F.col("transaction_status").isin(TRANSACTION_STATUSES)),
    ]


# Quarantine reason of each rule, in rule order.
REASONS = [
    "transaction_id is NULL",
    "account_id is NULL",
    "customer_id is NULL",
    "transaction_timestamp is NULL",
    "amount must be positive",
    "invalid transaction_type",
    "invalid transaction_status",
]


def is_valid() -> Column:
    return all_pass(rules())


def silver_from_clean(cleaned: DataFrame) -> DataFrame:
    """Valid, on-time rows, one per transaction id (earliest delivery wins)."""
    valid = is_valid()
    flagged = flag_late(cleaned, "transaction_timestamp", "landed_at", LATENESS_SECONDS, eligible=valid)
    on_time = flagged.where(valid & ~F.col(LATE_FLAG)).drop(LATE_FLAG)
    return earliest_delivery(on_time)


def earliest_delivery(on_time: DataFrame) -> DataFrame:
    """One row per id: the earliest delivery."""
    return keep_earliest(on_time, ["transaction_id"], ["landed_at", "file_name"])


def late_rows_from_clean(cleaned: DataFrame) -> DataFrame:
    """Valid rows dropped as late (the count is reported by the jobs)."""
    valid = is_valid()
    flagged = flag_late(cleaned, "transaction_timestamp", "landed_at", LATENESS_SECONDS, eligible=valid)
    return flagged.where(F.col(LATE_FLAG)).drop(LATE_FLAG)


def only_late(cleaned: DataFrame) -> DataFrame:
    """Valid transactions of which every delivery came too late for the trusted table, with how late the first one was.

    On-time rows sort before late ones, so one aggregation tells whether an id
    has an on-time row and else finds its earliest delivery.
    """
    valid = cleaned.where(is_valid())
    newest = landing_watermarks(valid, "transaction_timestamp", "landed_at", 0)
    joined, _ = join_checked(valid, newest, ["landed_at"], "left")
    behind = F.unix_seconds("_watermark") - F.unix_seconds("transaction_timestamp")
    rows = joined.select(*cleaned.columns, behind.alias("seconds_late"),
                         F.coalesce(behind >= LATENESS_SECONDS, F.lit(False)).alias(LATE_FLAG))
    return keep_earliest(rows, ["transaction_id"], [LATE_FLAG, "landed_at", "file_name"]).where(LATE_FLAG).drop(LATE_FLAG)


def quarantine_from_clean(cleaned: DataFrame) -> DataFrame:
    """Every row failing a rule, with all reasons; the exact complement of valid rows."""
    checks = [(~passes(rule), reason) for (_, rule), reason in zip(rules(), REASONS)]
    return cleaned.where(~is_valid()).withColumn("quarantine_reason", reasons_all(checks))


def stream_dedup_from_clean(cleaned: DataFrame) -> DataFrame:
    """Rows that are not late (any row's time counts), without later copies of an id."""
    flagged = flag_late(cleaned, "transaction_timestamp", "landed_at", LATENESS_SECONDS)
    on_time = flagged.where(~F.col(LATE_FLAG)).drop(LATE_FLAG)
    return keep_earliest_nonnull_keys(on_time, "transaction_id", ["landed_at", "file_name"])


def daily_summary(silver: DataFrame) -> DataFrame:
    """Counts and amounts per day, type, status, channel and currency."""
    return (silver
            .withColumn("transaction_date", F.to_date("transaction_timestamp"))
            .groupBy("transaction_date", "transaction_type", "transaction_status", "channel", "currency")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").alias("total_amount"),
                 mean_half_up("amount", 2).cast("decimal(22,2)").alias("average_amount"),
                 F.count_if(F.col("transaction_status") == "SUCCESS").alias("successful_transaction_count"),
                 F.count_if(F.col("transaction_status") == "FAILED").alias("failed_transaction_count"))
            .select("transaction_date", "transaction_type", "transaction_status", "channel", "currency",
                    F.col("transaction_count").cast("bigint"), F.col("total_amount").cast("decimal(28,2)"),
                    "average_amount", F.col("successful_transaction_count").cast("bigint"),
                    F.col("failed_transaction_count").cast("bigint")))


def monthly_statements(silver: DataFrame) -> DataFrame:
    """Per account and month with successful transactions: deposits, payments, and the balance before and after.

    The opening balance is the closing one of the account's previous statement.  Months are summed
    first, so the ordered window sees one row a month even for a very busy account.
    """
    deposit = F.col("transaction_type") == "DEPOSIT"
    last = F.max(F.struct("transaction_timestamp", "transaction_id", "balance_after_transaction"))
    months = silver.where(F.col("transaction_status") == "SUCCESS").groupBy(
        "account_id", F.trunc(F.to_date("transaction_timestamp"), "month").alias("statement_month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.when(deposit, F.col("amount")).otherwise(0)).cast("decimal(28,2)").alias("total_deposits"),
        F.sum(F.when(deposit, F.lit(0)).otherwise(F.col("amount"))).cast("decimal(28,2)").alias("total_payments"),
        last["balance_after_transaction"].alias("closing_balance"))
    opening = F.lag("closing_balance").over(Window.partitionBy("account_id").orderBy("statement_month"))
    return months.select("account_id", "statement_month", "transaction_count", "total_deposits", "total_payments",
                         opening.alias("opening_balance"), "closing_balance")


def large_withdrawals(silver: DataFrame) -> DataFrame:
    return (silver.where((F.col("transaction_type") == "WITHDRAWAL") & (F.col("amount") > LARGE_WITHDRAWAL_LIMIT))
                  .select("transaction_id", "account_id", "customer_id", "transaction_timestamp", "amount",
                          "transaction_status", F.lit("LARGE_WITHDRAWAL").alias("alert_type")))


def velocity(silver: DataFrame, with_customer: bool = False) -> DataFrame:
    """Transactions completing ``VELOCITY_COUNT`` or more for one account in the trailing window.

    The window ``[t - 60 s, t]`` spans at most the transaction's own clock
    minute and the one before it.  Each row is therefore also copied into the
    next minute as context, and the range window is partitioned by (account,
    minute): a very busy account is split into one small group per minute.
    """
    width = VELOCITY_WINDOW_SECONDS
    sec = F.unix_seconds("transaction_timestamp")
    slot = F.floor(sec / width)
    copies = F.explode(F.array(F.struct(slot.alias("slot"), F.lit(True).alias("own")),
                               F.struct((slot + 1).alias("slot"), F.lit(False).alias("own"))))
    rows = silver.select("transaction_id", "account_id", "customer_id", "transaction_timestamp",
                         sec.alias("_sec"), copies.alias("_copy"))
    w = Window.partitionBy("account_id", F.col("_copy.slot")).orderBy("_sec").rangeBetween(-width, 0)
    counted = (rows.withColumn("transactions_in_window", F.count(F.lit(1)).over(w))
                   .where(F.col("_copy.own") & (F.col("transactions_in_window") >= VELOCITY_COUNT)))
    cols = ["transaction_id", "account_id", "transaction_timestamp",
            F.col("transactions_in_window").cast("bigint").alias("transactions_in_window"),
            F.lit("VELOCITY").alias("alert_type")]
    if with_customer:
        cols.append("customer_id")
    return counted.select(*cols)


# ---- datasets over the landing tables --------------------------------------------------------

def bronze_transaction(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_transactions(spark, root), TRANSACTIONS, run or RunInfo())


def silver_transaction(spark: SparkSession, root: str) -> DataFrame:
    return silver_from_clean(clean(raw_transactions(spark, root)))


def quarantine_transaction(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_from_clean(clean(raw_transactions(spark, root)))


def stream_dedup_transaction(spark: SparkSession, root: str) -> DataFrame:
    return stream_dedup_from_clean(clean(raw_transactions(spark, root)))


def transaction_expectations(spark: SparkSession, root: str) -> DataFrame:
    return rule_counts(clean(raw_transactions(spark, root)), rules())


def daily_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_summary(silver_transaction(spark, root))


def alert_large_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    return large_withdrawals(silver_transaction(spark, root))


def alert_transaction_velocity(spark: SparkSession, root: str) -> DataFrame:
    return velocity(silver_transaction(spark, root))


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    return monthly_statements(silver_transaction(spark, root))


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    return only_late(clean(raw_transactions(spark, root)))
