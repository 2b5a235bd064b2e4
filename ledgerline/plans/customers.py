"""Customer master: cleaning, latest delivery per customer, and the
documented identity and profile rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import CUSTOMERS
from ledgerline.functions.parse import parse_date, parse_double
from ledgerline.functions.text import first_upper, strip
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.landing import land_feed
from ledgerline.operators.quality import reasons_all
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

# Reference date of age rules and profiles.
AS_OF = _dt.date(2024, 4, 1)
ADULT_AGE = 18
CUSTOMER_STATUSES = ["ACTIVE", "INACTIVE"]
GENDER_LETTERS = ["M", "F", "O"]
# An e-mail address: one '@', text before it, a dotted domain after it.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"
MOBILE_PATTERN = r"^[0-9]{10}$"
AADHAAR_PATTERN = r"^[0-9]{12}$"

TEXT_COLUMNS = [c for c in CUSTOMERS.columns if c not in ("dob", "annual_income")]


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMERS.table)


def clean_value(column: str, value: Column) -> Column:
    """Clean one customer value the way the master is cleaned."""
    if column == "email":
        return F.lower(strip(value))
    if column == "customer_status":
        return F.upper(strip(value))
    if column == "gender":
        return first_upper(strip(value))
    if column == "dob":
        return parse_date(value)
    if column == "annual_income":
        return parse_double(value)
    return strip(value)


def clean(raw: DataFrame) -> DataFrame:
    return raw.select(*[clean_value(c, F.col(c)).alias(c) for c in CUSTOMERS.columns], "file_name", "landed_at")


def latest(cleaned: DataFrame) -> DataFrame:
    """One row per customer id: latest delivery, then greatest file, then smallest values."""
    return keep_latest(cleaned.where(F.col("customer_id").isNotNull()), ["customer_id"], ["landed_at", "file_name"])


def age_at(dob: Column, as_of: _dt.date) -> Column:
    """Whole years from ``dob`` to ``as_of``; a 29 February birthday is reached on 28 February."""
    return F.floor(F.months_between(F.lit(as_of), dob) / 12).cast("int")


def profile_checks(as_of: _dt.date = AS_OF) -> list[tuple[Column, str]]:
    """What may be wrong with a customer, as failure condition and reason."""
    present = lambda c: F.col(c).isNotNull()
    return [
        (F.col("customer_id").isNull(), "missing customer_id"),
        (F.col("first_name").isNull(), "missing first_name"),
        (F.col("last_name").isNull(), "missing last_name"),
        (F.col("pan_number").isNull(), "missing pan_number"),
        (F.col("dob").isNull() | (age_at(F.col("dob"), as_of) < ADULT_AGE), "under 18"),
        (present("email") & ~F.col("email").rlike(EMAIL_PATTERN), "invalid email"),
        (present("mobile_number") & ~F.col("mobile_number").rlike(MOBILE_PATTERN), "invalid mobile_number"),
        (present("aadhaar_number") & ~F.regexp_replace("aadhaar_number", r"\s", "").rlike(AADHAAR_PATTERN),
         "invalid aadhaar_number"),
        (present("gender") & ~F.upper(F.substring("gender", 1, 1)).isin(GENDER_LETTERS), "invalid gender"),
        (F.col("annual_income") < 0, "negative annual_income"),
        (~F.coalesce(F.col("customer_status").isin(CUSTOMER_STATUSES), F.lit(False)), "invalid customer_status"),
    ]


def quarantine_from(silver: DataFrame, cleaned: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    rows = silver.unionByName(cleaned.where(F.col("customer_id").isNull()))
    return (rows.withColumn("quarantine_reason", reasons_all(profile_checks(as_of)))
                .where(F.col("quarantine_reason") != "")
                .select("customer_id", "first_name", "last_name", "file_name", "landed_at", "quarantine_reason"))


def bronze_customer(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_customers(spark, root), CUSTOMERS, run or RunInfo())


def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    return latest(clean(raw_customers(spark, root)))


def quarantine_customer(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean(raw_customers(spark, root))
    return quarantine_from(latest(cleaned), cleaned)
