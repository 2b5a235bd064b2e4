"""What the bank knows across products: risk and value of each customer, and the business of each branch."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import strip
from ledgerline.operators.history import current_versions
from ledgerline.plans import accounts, branches, customers, fraud, history, kyc, loans, logins, transactions
from ledgerline.plans.marts import AS_OF

ALERT_DAYS = 30
VOLUME_DAYS = 90


def risk(silver_customers: DataFrame, loan_metrics: DataFrame, alert_days: DataFrame, kyc_status: DataFrame,
         as_of: _dt.date = AS_OF) -> DataFrame:
    """Open high-risk loans, fraud alerts of the last days and verification status of each customer, as one band.

    Two or three warning signs make the risk HIGH, one makes it MEDIUM.
    """
    first = as_of - _dt.timedelta(days=ALERT_DAYS)
    high = loan_metrics.where("risk_category = 'HIGH' AND (status IS NULL OR status != 'CLOSED')").select("customer_id", F.lit(1).alias("loan"))
    recent = alert_days.where(F.col("alert_date").between(first, as_of - _dt.timedelta(days=1))).select("customer_id", F.lit(1).alias("alert"))
    counts = high.unionByName(recent, allowMissingColumns=True).groupBy("customer_id").agg(
        F.count("loan").alias("loans"), F.count("alert").alias("alerts"))
    verified = kyc_status.select("customer_id", F.when(F.col("verified_flag") == 1, "VERIFIED").when(
        F.col("pending_flag") == 1, "PENDING").otherwise("REJECTED").alias("status"))
    joined = silver_customers.select("customer_id").join(counts, "customer_id", "left").join(verified, "customer_id", "left").select(
        "customer_id", F.coalesce("loans", F.lit(0)).cast("bigint").alias("high_risk_loans"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("recent_fraud_alerts"), F.coalesce("status", F.lit("NONE")).alias("kyc_status"))
    signs = sum(sign.cast("int") for sign in (F.col("high_risk_loans") > 0, F.col("recent_fraud_alerts") > 0, F.col("kyc_status") != "VERIFIED"))
    return joined.withColumn("risk_band", F.when(signs >= 2, "HIGH").when(signs == 1, "MEDIUM").otherwise("LOW"))


def value(current_customers: DataFrame, current_accounts: DataFrame, current_loans: DataFrame, silver_transactions: DataFrame,
          as_of: _dt.date = AS_OF) -> DataFrame:
    """Deposits, loans outstanding and recent transaction volume of everyone with a current record, account or loan.

    All amounts are stacked and summed in one aggregation, so a very active customer combines before the shuffle.
    """
    day = F.to_date("transaction_timestamp")
    recent = silver_transactions.where((F.col("transaction_status") == "SUCCESS") & (day < F.lit(as_of))
                                       & (day >= F.lit(as_of - _dt.timedelta(days=VOLUME_DAYS))))
    known = F.lit(True).alias("known")
    parts = [current_customers.select("customer_id", known), current_accounts.select("customer_id", known, F.col("balance").alias("deposit")),
             current_loans.select("customer_id", known, F.col("outstanding_balance").alias("loan")),
             recent.select("customer_id", F.col("amount").alias("volume"))]
    stacked = parts[1]
    for part in (parts[2], parts[3], parts[0]):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = stacked.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("known").alias("known"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("deposit", "loan", "volume")])
    return sums.where("known").select(
        "customer_id", F.col("deposit").cast("decimal(28,2)").alias("total_deposits"), F.col("loan").cast("double").alias("loans_outstanding"),
        F.col("volume").cast("decimal(28,2)").alias("transaction_volume_90d"))


def scorecard(silver_branches: DataFrame, silver_customers: DataFrame, silver_accounts: DataFrame, silver_loans: DataFrame,
              silver_transactions: DataFrame) -> DataFrame:
    """Customers, accounts, deposits, loans and transaction volume of each branch.

    Records of no or an unknown branch share one row without id and name.  The five sources are
    stacked and summed by branch first; only those few sums are matched with the branches.
    """
    branch, one = strip("branch_id").alias("branch"), F.lit(1)
    parts = [
        silver_customers.select(branch, one.alias("customer_count")),
        silver_accounts.select(branch, one.alias("account_count"), F.col("balance").cast("decimal(28,2)").alias("total_deposits")),
        silver_loans.select(branch, one.alias("loan_count"), (F.col("status") == "DEFAULTED").cast("int").alias("defaulted_loans"),
                            F.col("outstanding_balance").alias("loans_outstanding")),
        silver_transactions.where("transaction_status = 'SUCCESS'").select(
            branch, one.alias("transaction_count"), F.col("amount").cast("decimal(28,2)").alias("transaction_volume"))]
    kinds = {"customer_count": "bigint", "account_count": "bigint", "total_deposits": "decimal(28,2)", "loan_count": "bigint",
             "defaulted_loans": "bigint", "loans_outstanding": "double", "transaction_count": "bigint", "transaction_volume": "decimal(28,2)"}
    sums = [F.sum(c).alias(c) for c in kinds]
    stacked = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    names = silver_branches.select("branch_id", "branch_name")
    known = names.select("branch_id", F.col("branch_id").alias("branch"))
    totals = stacked.groupBy("branch").agg(*sums).join(known, "branch", "left").groupBy("branch_id").agg(*sums)
    rows = names.join(totals, "branch_id", "left").unionByName(totals.where("branch_id IS NULL"), allowMissingColumns=True)
    return rows.select("branch_id", "branch_name", *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


def blocks(silver_logins: DataFrame, silver_accounts: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Accounts to block after too many failed logins in a day, with the payments that left them afterwards."""
    due = silver_accounts.select("account_id", "customer_id").join(logins.block_times(silver_logins), "customer_id")
    payments = silver_transactions.where("transaction_status = 'SUCCESS' AND transaction_type <> 'DEPOSIT'").select(
        "account_id", "transaction_timestamp", "amount")
    after = (payments.join(due.select("account_id", "blocked_at"), "account_id").where("transaction_timestamp > blocked_at")
                     .groupBy("account_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    return due.join(after, "account_id", "left").select(
        "account_id", "customer_id", "blocked_at", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments_after"),
        F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("amount_after"))


# ---- datasets over the landing tables --------------------------------------------------------

def customer_risk(spark: SparkSession, root: str) -> DataFrame:
    silver = transactions.silver_transaction(spark, root)
    silver_logins = logins.silver_login(spark, root)
    alerts = fraud.alert_days(transactions.large_withdrawals(silver), logins.failed_login_bursts(silver_logins),
                              transactions.velocity(silver, with_customer=True), logins.compare_with_previous(silver_logins))
    return risk(customers.silver_customer(spark, root), loans.loan_metrics(spark, root), alerts, kyc.kyc_customer_status(spark, root))


def relationship_value(spark: SparkSession, root: str) -> DataFrame:
    return value(current_versions(history.scd2_customer(spark, root)), history.scd2_current(spark, root),
                 current_versions(history.scd2_loan(spark, root)), transactions.silver_transaction(spark, root))


def branch_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecard(branches.silver_branch(spark, root), customers.silver_customer(spark, root), accounts.silver_account(spark, root),
                     loans.silver_loan(spark, root), transactions.silver_transaction(spark, root))


def account_blocks(spark: SparkSession, root: str) -> DataFrame:
    return blocks(logins.silver_login(spark, root), accounts.silver_account(spark, root), transactions.silver_transaction(spark, root))


def loan_migration(spark: SparkSession, root: str) -> DataFrame:
    return loans.migration(history.scd2_loan(spark, root))
