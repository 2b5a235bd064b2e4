"""Identity verification (KYC): cleaning, verification flags, validation,
per-customer status and the compliance summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import KYC
from ledgerline.functions.parse import parse_date
from ledgerline.functions.text import blank_to_null
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.landing import land_feed
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

KYC_STATUSES = ["VERIFIED", "PENDING", "REJECTED"]


def raw_kyc(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, KYC.table)


def clean(raw: DataFrame) -> DataFrame:
    document = F.upper(blank_to_null("document_type"))
    status = F.upper(blank_to_null("status"))
    verified = lambda doc: F.when(document.isNull() | status.isNull(), F.lit(None).cast("boolean")) \
                            .otherwise((document == doc) & (status == "VERIFIED"))
    return raw.select(
        blank_to_null("kyc_id").alias("kyc_id"),
        blank_to_null("customer_id").alias("customer_id"),
        document.alias("document_type"),
        F.upper(blank_to_null("pan_number")).alias("pan_number"),
        F.nullif(F.regexp_replace("aadhaar_number", r"\s", ""), F.lit("")).alias("aadhaar_number"),
        parse_date("verification_date").alias("verification_date"),
        blank_to_null("verified_by").alias("verified_by"),
        status.alias("status"),
        verified("PAN").alias("pan_verified"),
        verified("AADHAAR").alias("aadhaar_verified"),
        F.when(status.isin(KYC_STATUSES), status).otherwise(F.lit("UNKNOWN")).alias("kyc_status"),
        F.lit(None).cast("date").alias("expiry_date"),
        "file_name", "landed_at",
    )


def is_valid() -> Column:
    return F.col("customer_id").isNotNull() & F.col("kyc_id").isNotNull() & (F.col("kyc_status") != "UNKNOWN")


def latest_valid(cleaned: DataFrame) -> DataFrame:
    return keep_latest(cleaned.where(is_valid()), ["kyc_id"], ["landed_at", "file_name"])


def quarantined(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(~is_valid())


def customer_status(silver: DataFrame) -> DataFrame:
    flag = lambda cond: F.max(F.when(cond, 1).otherwise(0)).cast("int")
    return silver.groupBy("customer_id").agg(
        flag(F.col("pan_verified")).alias("pan_verified_flag"),
        flag(F.col("aadhaar_verified")).alias("aadhaar_verified_flag"),
        flag(F.col("kyc_status") == "VERIFIED").alias("verified_flag"),
        flag(F.col("kyc_status") == "PENDING").alias("pending_flag"),
        flag(F.col("kyc_status") == "REJECTED").alias("rejected_flag"),
    )


def compliance_summary(status: DataFrame) -> DataFrame:
    full = (F.col("pan_verified_flag") == 1) & (F.col("aadhaar_verified_flag") == 1) & (F.col("verified_flag") == 1)
    totals = status.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("verified_flag").alias("verified_customers"),
        F.sum("pending_flag").alias("pending_customers"),
        F.sum("rejected_flag").alias("rejected_customers"),
        F.sum("pan_verified_flag").alias("pan_verified_customers"),
        F.sum("aadhaar_verified_flag").alias("aadhaar_verified_customers"),
        F.count_if(full).alias("fully_compliant_customers"),
    )
    rate = lambda c: F.when(F.col("total_customers") > 0,
                            F.round(F.col(c).cast("decimal(20,0)") * 100 / F.col("total_customers"), 2).cast("double")
                            ).otherwise(F.lit(0.0))
    return totals.select(
        F.col("total_customers").cast("bigint"),
        *[F.col(c).cast("bigint") for c in ["verified_customers", "pending_customers", "rejected_customers",
                                            "pan_verified_customers", "aadhaar_verified_customers",
                                            "fully_compliant_customers"]],
        rate("pan_verified_customers").alias("pan_verification_rate"),
        rate("aadhaar_verified_customers").alias("aadhaar_verification_rate"),
        rate("fully_compliant_customers").alias("full_compliance_rate"),
    )


def bronze_kyc(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_kyc(spark, root), KYC, run or RunInfo())


def silver_kyc(spark: SparkSession, root: str) -> DataFrame:
    return latest_valid(clean(raw_kyc(spark, root)))


def quarantine_kyc(spark: SparkSession, root: str) -> DataFrame:
    return quarantined(clean(raw_kyc(spark, root)))


def kyc_customer_status(spark: SparkSession, root: str) -> DataFrame:
    return customer_status(silver_kyc(spark, root))


def kyc_compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    return compliance_summary(kyc_customer_status(spark, root))
