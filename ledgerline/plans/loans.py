"""Loan master: cleaning with conformed categories, validation with the first
failed rule, business rules, metrics and the published performance table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import LOANS
from ledgerline.functions.parse import parse_date, parse_double, parse_int
from ledgerline.functions.text import blank_to_null
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.landing import land_feed
from ledgerline.operators.quality import reason_first
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

AS_OF = _dt.date(2024, 4, 1)

# Loan type synonyms mapped to the published names.
LOAN_TYPE_NAMES = {"HOME": "HOME LOAN", "PERSONAL": "PERSONAL LOAN"}
# Loan statuses kept as delivered; DEFAULT is a synonym of DEFAULTED; the rest is UNKNOWN.
LOAN_STATUSES = ["ACTIVE", "CLOSED", "DEFAULTED"]
STATUS_SYNONYMS = {"DEFAULT": "DEFAULTED"}

DOUBLE_COLUMNS = ["loan_amount", "interest_rate", "monthly_emi", "outstanding_balance", "loan_to_income_ratio"]
INT_COLUMNS = ["paid_emi", "remaining_emi"]

def validation_checks() -> list[tuple[Column, str]]:
    """Validation rules, first failure wins (NULL tenure passes)."""
    return [
        (F.col("loan_id").isNull(), "loan_id is NULL"),
        (F.col("customer_id").isNull(), "customer_id is NULL"),
        (F.col("branch_id").isNull(), "branch_id is NULL"),
        (F.col("loan_amount") < 0, "loan_amount is negative"),
        (F.col("interest_rate") < 0, "interest_rate is negative"),
        (F.col("tenure_years") <= 0, "tenure_years must be greater than zero"),
    ]


def business_checks() -> list[tuple[Column, str]]:
    """Business rules of the published table, first failure wins (NULL tenure passes)."""
    return [
        (F.col("loan_amount") < 0, "Loan amount cannot be negative"),
        (F.col("outstanding_balance") < 0, "Outstanding balance cannot be negative"),
        (F.col("outstanding_balance") > F.col("loan_amount"), "Outstanding balance exceeds loan amount"),
        (F.col("interest_rate") < 0, "Interest rate cannot be negative"),
        (F.col("tenure_years") <= 0, "Tenure must be greater than zero"),
        (F.col("paid_emi") < 0, "Paid EMI cannot be negative"),
        (F.col("remaining_emi") < 0, "Remaining EMI cannot be negative"),
    ]


def raw_loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOANS.table)


def conform_type(c: Column) -> Column:
    t = F.upper(c)
    out = F.when(t.isNull(), F.lit("UNKNOWN"))
    for src, dst in LOAN_TYPE_NAMES.items():
        out = out.when(t == src, F.lit(dst))
    return out.otherwise(t)


def conform_status(c: Column) -> Column:
    s = F.upper(c)
    for src, dst in STATUS_SYNONYMS.items():
        s = F.when(s == src, F.lit(dst)).otherwise(s)
    return F.when(s.isin(LOAN_STATUSES), s).otherwise(F.lit("UNKNOWN"))


def clean(raw: DataFrame) -> DataFrame:
    """Trim, conform type and status, parse numbers; NULL numbers become 0 except tenure."""
    cols = {
        "loan_id": blank_to_null("loan_id"),
        "customer_id": blank_to_null("customer_id"),
        "branch_id": blank_to_null("branch_id"),
        "loan_type": conform_type(blank_to_null("loan_type")),
        "tenure_years": parse_int("tenure_years"),
        "sanction_date": parse_date("sanction_date"),
        "status": conform_status(blank_to_null("status")),
    }
    for c in DOUBLE_COLUMNS:
        cols[c] = F.coalesce(parse_double(c), F.lit(0.0))
    for c in INT_COLUMNS:
        cols[c] = F.coalesce(parse_int(c), F.lit(0))
    return raw.select(*[cols[c].alias(c) for c in LOANS.columns], "file_name", "landed_at")


def with_validation(cleaned: DataFrame) -> DataFrame:
    error = reason_first(validation_checks())
    return (cleaned.withColumn("_validation_error", error)
                   .withColumn("_is_valid", F.col("_validation_error").isNull()))


def latest_valid(cleaned: DataFrame) -> DataFrame:
    valid = with_validation(cleaned).where(F.col("_is_valid")).drop("_validation_error", "_is_valid")
    return keep_latest(valid, ["loan_id"], ["landed_at", "file_name"])


def quarantined(cleaned: DataFrame) -> DataFrame:
    return (with_validation(cleaned).where(~F.col("_is_valid"))
                                    .select(*cleaned.columns, "_is_valid", "_validation_error"))


def business_rules(silver: DataFrame) -> DataFrame:
    return (silver.withColumn("_business_rule_error", reason_first(business_checks()))
                  .withColumn("_business_rule_valid", F.col("_business_rule_error").isNull()))


def metrics(silver: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    emi_total = F.col("paid_emi").cast("bigint") + F.col("remaining_emi")
    return silver.select(
        *silver.columns,
        F.when(F.col("loan_amount") > 0, F.col("outstanding_balance") / F.col("loan_amount") * 100)
         .otherwise(F.lit(0.0)).alias("loan_outstanding_pct"),
        F.when(emi_total > 0, F.col("paid_emi") / emi_total * 100).otherwise(F.lit(0.0)).alias("emi_completion_pct"),
        F.datediff(F.lit(as_of), F.col("sanction_date")).alias("loan_age_days"),
        F.when((F.col("status") == "DEFAULTED") | (F.col("loan_to_income_ratio") >= 5), "HIGH")
         .when(F.col("loan_to_income_ratio") >= 3, "MEDIUM").otherwise("LOW").alias("risk_category"),
    )


def performance(silver: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    kept = business_rules(silver).where(F.col("_business_rule_valid")).drop("_business_rule_error", "_business_rule_valid")
    m = metrics(kept, as_of)
    return m.select(
        *m.columns,
        F.col("loan_outstanding_pct").alias("outstanding_ratio_pct"),
        F.when(F.col("status") == "DEFAULTED", "CRITICAL").when(F.col("emi_completion_pct") >= 75, "GOOD")
         .when(F.col("emi_completion_pct") >= 40, "WATCH").otherwise("AT_RISK").alias("loan_performance"),
    )


def by_branch(published: DataFrame) -> DataFrame:
    """Published loans by branch and type: counts by status, amounts, outstanding share and default rate."""
    of_status = lambda status: F.count_if(F.col("status") == status)
    sums = published.groupBy("branch_id", "loan_type").agg(
        F.count(F.lit(1)).alias("total_loans"), of_status("ACTIVE").alias("active_loans"), of_status("CLOSED").alias("closed_loans"),
        of_status("DEFAULTED").alias("defaulted_loans"), F.sum("loan_amount").alias("total_loan_amount"),
        F.sum("outstanding_balance").alias("total_outstanding"), F.avg("interest_rate").alias("average_interest_rate"))
    share = F.when(F.col("total_loan_amount") == 0, 0.0).otherwise(F.try_divide("total_outstanding", "total_loan_amount") * 100)
    return sums.withColumn("outstanding_pct", share).withColumn("default_rate", F.col("defaulted_loans") / F.col("total_loans") * 100)


def migration(versions: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per month, how many loans and how much balance moved from one status to another.

    Each version of a loan stands at the month starts it spans; what stands at a month start
    ends the month before and begins the next.  Loans without a version there have status NONE.
    """
    def month_of(moment):
        return F.trunc(F.to_date(moment), "month")

    def at_start(moment):
        return moment == month_of(moment).cast("timestamp")

    start, end = F.col("__START_AT"), F.col("__END_AT")
    close = F.trunc(F.lit(as_of), "month")
    first = F.when(at_start(start), month_of(start)).otherwise(F.add_months(month_of(start), 1))
    last = F.least(close, F.when(at_start(end), F.add_months(month_of(end), -1)).otherwise(month_of(end)))
    starts = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    status = F.when(F.col("status") == "DEFAULT", "DEFAULTED").when(
        F.col("status").isin("ACTIVE", "CLOSED", "DEFAULTED"), F.col("status")).otherwise("UNKNOWN")
    standing = versions.select("loan_id", F.struct(status.alias("status"), F.col("outstanding_balance").alias("balance")).alias("state"),
                               F.explode(starts).alias("start"))
    sides = standing.select("loan_id", F.explode(F.array(
        F.struct(F.col("start").alias("month"), F.col("state").alias("before"), F.lit(None).cast(standing.schema["state"].dataType).alias("after")),
        F.struct(F.add_months("start", -1).alias("month"), F.lit(None).cast(standing.schema["state"].dataType).alias("before"),
                 F.col("state").alias("after")))).alias("side")).select("loan_id", "side.*")
    earliest = versions.agg(month_of(F.min("__START_AT"))).scalar()
    moves = sides.groupBy("loan_id", "month").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return (moves.where((F.col("month") < close) & (F.col("month") >= earliest))
                 .groupBy("month", F.coalesce("before.status", F.lit("NONE")).alias("from_status"),
                          F.coalesce("after.status", F.lit("NONE")).alias("to_status"))
                 .agg(F.count(F.lit(1)).alias("loan_count"), F.coalesce(F.sum("before.balance"), F.lit(0.0)).alias("balance_from"),
                      F.coalesce(F.sum("after.balance"), F.lit(0.0)).alias("balance_to")))


def bronze_loan(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_loans(spark, root), LOANS, run or RunInfo())


def silver_loan(spark: SparkSession, root: str) -> DataFrame:
    return latest_valid(clean(raw_loans(spark, root)))


def quarantine_loan(spark: SparkSession, root: str) -> DataFrame:
    return quarantined(clean(raw_loans(spark, root)))


def loan_business_rules(spark: SparkSession, root: str) -> DataFrame:
    return business_rules(silver_loan(spark, root)).select("loan_id", "_business_rule_error", "_business_rule_valid")


def loan_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics(silver_loan(spark, root).drop("file_name", "landed_at"))


def loan_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance(silver_loan(spark, root).drop("file_name", "landed_at"))


def loan_summary(spark: SparkSession, root: str) -> DataFrame:
    return by_branch(loan_performance(spark, root))
