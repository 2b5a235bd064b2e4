"""Published (gold) tables over the histories and silver tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import CUSTOMERS
from ledgerline.operators.history import END, START, current_versions
from ledgerline.plans import customers, history, kyc, loans, transactions

AS_OF = _dt.date(2024, 4, 1)

# Annual income bands: (upper bound, label), checked in order; above the last is VERY_HIGH.
INCOME_BANDS = [(500000, "LOW"), (1500000, "MEDIUM"), (3000000, "HIGH")]


def profile(history_rows: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customer 360: one row per history version with name, age, income band and active flag."""
    income = F.col("annual_income")
    band = F.when(income.isNull(), "UNKNOWN")
    for bound, label in INCOME_BANDS:
        band = band.when(income < bound, label)
    band = band.otherwise("VERY_HIGH")
    is_current = F.col(END).isNull()
    active = F.when(is_current, F.col("customer_status") == "ACTIVE").otherwise(F.lit(False))
    return history_rows.select(
        *CUSTOMERS.columns,
        F.col(START).alias("effective_start"),
        F.col(END).alias("effective_end"),
        is_current.alias("is_current"),
        F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("customer_name"),
        customers.age_at(F.col("dob"), as_of).alias("age"),
        band.alias("income_category"),
        active.alias("customer_active_flag"),
    )


def portfolio(current_accounts: DataFrame) -> DataFrame:
    status = F.col("account_status")
    g = current_accounts.groupBy("branch_id", "account_type").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(status == "ACTIVE").alias("active_accounts"),
        F.count_if(status == "DORMANT").alias("dormant_accounts"),
        F.count_if(status == "CLOSED").alias("closed_accounts"),
        F.sum("balance").alias("total_balance"),
        F.avg("balance").alias("average_balance"),
        F.min("balance").alias("minimum_account_balance"),
        F.max("balance").alias("maximum_account_balance"))
    return g.select("branch_id", "account_type",
                    *[F.col(c).cast("bigint") for c in ["total_accounts", "active_accounts", "dormant_accounts",
                                                        "closed_accounts"]],
                    F.col("total_balance").cast("decimal(28,2)"), F.col("average_balance").cast("decimal(22,6)"),
                    "minimum_account_balance", "maximum_account_balance")


def balances(current_accounts: DataFrame) -> DataFrame:
    g = current_accounts.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("balance").alias("total_balance"),
        F.avg("balance").alias("average_balance"),
        F.min("balance").alias("minimum_balance"),
        F.max("balance").alias("maximum_balance"),
        F.sum("minimum_balance").alias("total_required_minimum_balance"),
        F.avg("interest_rate").alias("average_interest_rate"))
    return g.select("account_type", F.col("account_count").cast("bigint"),
                    F.col("total_balance").cast("decimal(28,2)"), F.col("average_balance").cast("decimal(22,6)"),
                    "minimum_balance", "maximum_balance",
                    F.col("total_required_minimum_balance").cast("decimal(28,2)"),
                    F.col("average_interest_rate").cast("decimal(9,6)"))


def card_metrics(current_cards: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    norm = lambda c: F.upper(F.trim(F.col(c)))
    status = F.col("card_status")
    g = (current_cards
         .select("*", norm("card_type").alias("card_category"), norm("network").alias("card_network"),
                 norm("status").alias("card_status"))
         .groupBy("card_category", "card_network", "card_status")
         .agg(F.count_distinct("card_id").alias("total_cards"),
              F.count_distinct("customer_id").alias("unique_customers"),
              F.count_if(status == "ACTIVE").alias("active_cards"),
              F.count_if(status == "BLOCKED").alias("blocked_cards"),
              F.count_if(status == "INACTIVE").alias("inactive_cards"),
              F.count_if(F.col("expiry_date") < F.lit(as_of)).alias("expired_cards"),
              F.sum("credit_limit").alias("total_credit_limit"),
              F.avg("credit_limit").alias("avg_credit_limit"),
              F.max("credit_limit").alias("max_credit_limit"),
              F.sum("daily_limit").alias("total_daily_limit"),
              F.avg("daily_limit").alias("avg_daily_limit"),
              F.max("daily_limit").alias("max_daily_limit")))
    pct = lambda c: F.when(F.col("total_cards") > 0, F.col(c) / F.col("total_cards") * 100).otherwise(F.lit(0.0))
    return g.select(
        "card_category", "card_network", "card_status",
        *[F.col(c).cast("bigint") for c in ["total_cards", "unique_customers", "active_cards", "blocked_cards",
                                            "inactive_cards", "expired_cards"]],
        "total_credit_limit", "avg_credit_limit", "max_credit_limit",
        "total_daily_limit", "avg_daily_limit", "max_daily_limit",
        pct("active_cards").alias("active_card_percentage"),
        pct("blocked_cards").alias("blocked_card_percentage"),
        pct("expired_cards").alias("expired_card_percentage"))


def customer_dimension(customer_history: DataFrame) -> DataFrame:
    return current_versions(customer_history).select(
        "customer_id", "first_name", "last_name", "city", "state", "customer_status", "branch_id", "annual_income",
        F.col(START).alias("valid_from"))


def account_dimension(current_accounts: DataFrame) -> DataFrame:
    return current_accounts.select("account_id", "customer_id", "branch_id", "account_type", "account_status",
                                   "balance", F.col(START).alias("valid_from"))


def transaction_fact(silver: DataFrame, dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every silver transaction with current account and customer attributes.

    Both dimensions hold one row per key, so the left joins never add rows.
    A very busy account is a skewed join key on the transaction side;
    adaptive execution splits that partition and copies the one matching
    dimension row to each split.
    """
    acc = dim_account.select(F.col("account_id").alias("_acc_id"), "account_type",
                             F.col("branch_id").alias("account_branch_id"), "account_status")
    cus = dim_customer.select(F.col("customer_id").alias("_cus_id"), F.col("city").alias("customer_city"),
                              "customer_status")
    return (silver.join(acc, silver["account_id"] == acc["_acc_id"], "left")
                  .join(cus, silver["customer_id"] == cus["_cus_id"], "left")
                  .select("transaction_id", "transaction_timestamp", "transaction_type", "amount", "currency",
                          "channel", "transaction_status", "account_id", "customer_id", "account_type",
                          "account_branch_id", "account_status", "customer_city", "customer_status"))


def overview(profiles: DataFrame, current_accounts: DataFrame, performance: DataFrame, silver_txn: DataFrame,
             compliance: DataFrame) -> DataFrame:
    """One row of bank-wide figures.

    The five inputs are tagged and stacked into one narrow table and reduced
    by a single aggregation (partial aggregation on every partition), so no
    join between the one-row results is needed.
    """
    def part(df: DataFrame, tag: str, **values) -> DataFrame:
        slots = {"_flag": "boolean", "_balance": "decimal(18,2)", "_outstanding": "double",
                 "_amount": "decimal(18,2)", "_rate": "double"}
        cols = [F.lit(tag).alias("_src")]
        cols += [(values[k] if k in values else F.lit(None)).cast(t).alias(k) for k, t in slots.items()]
        return df.select(*cols)

    stacked = (part(profiles, "customer", _flag=F.col("customer_active_flag"))
               .unionByName(part(current_accounts, "account", _balance=F.col("balance")))
               .unionByName(part(performance, "loan", _outstanding=F.col("outstanding_balance")))
               .unionByName(part(silver_txn.where(F.col("transaction_status") == "SUCCESS"), "transaction",
                                 _amount=F.col("amount")))
               .unionByName(part(compliance, "kyc", _rate=F.col("full_compliance_rate"))))
    src = F.col("_src")
    return stacked.agg(
        F.count_if((src == "customer") & F.coalesce(F.col("_flag"), F.lit(False))).cast("bigint").alias("active_customers"),
        F.sum(F.when(src == "account", F.col("_balance"))).cast("decimal(28,2)").alias("total_deposits"),
        F.sum(F.when(src == "loan", F.col("_outstanding"))).alias("loans_outstanding"),
        F.count_if(src == "transaction").cast("bigint").alias("transaction_count"),
        F.sum(F.when(src == "transaction", F.col("_amount"))).cast("decimal(28,2)").alias("transaction_volume"),
        F.max(F.when(src == "kyc", F.col("_rate"))).alias("kyc_compliance_rate"),
    )


# ---- datasets over the landing tables --------------------------------------------------------

def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return profile(history.scd2_customer(spark, root))


def account_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return portfolio(history.scd2_current(spark, root))


def account_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    return balances(history.scd2_current(spark, root))


def card_summary(spark: SparkSession, root: str) -> DataFrame:
    return card_metrics(current_versions(history.scd2_card(spark, root)))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return customer_dimension(history.scd2_customer(spark, root))


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    return account_dimension(history.scd2_current(spark, root))


def fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    return transaction_fact(transactions.silver_transaction(spark, root), dim_account(spark, root),
                            dim_customer(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return overview(customer_360(spark, root), history.scd2_current(spark, root), loans.loan_performance(spark, root),
                    transactions.silver_transaction(spark, root), kyc.kyc_compliance_summary(spark, root))
