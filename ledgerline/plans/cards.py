"""Card master and card change events: cleaning, required ids, latest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import CARDS, VALID_OPERATIONS
from ledgerline.functions.parse import parse_date, parse_double, parse_timestamp
from ledgerline.functions.text import blank_to_null, placeholders_to_null, strip
from ledgerline.operators.dedup import keep_earliest, keep_latest
from ledgerline.operators.landing import land_feed
from ledgerline.operators.quality import all_pass, passes, reasons_all
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

REQUIRED_IDS = ["card_id", "account_id", "customer_id"]


def raw_cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CARDS.table)


def clean(raw: DataFrame) -> DataFrame:
    """Trim, map placeholder text to NULL, upper-case codes, parse limits and dates."""
    text = lambda c: placeholders_to_null(c)
    return raw.select(
        text("card_id").alias("card_id"),
        text("account_id").alias("account_id"),
        text("customer_id").alias("customer_id"),
        text("card_number").alias("card_number"),
        F.upper(text("card_type")).alias("card_type"),
        F.upper(text("network")).alias("network"),
        parse_double("credit_limit").alias("credit_limit"),
        parse_double("daily_limit").alias("daily_limit"),
        text("cvv").alias("cvv"),
        parse_date("issue_date").alias("issue_date"),
        parse_date("expiry_date").alias("expiry_date"),
        F.upper(text("status")).alias("status"),
        "file_name", "landed_at",
    )


def id_rules():
    return [(f"{c}_not_null", F.col(c).isNotNull()) for c in REQUIRED_IDS]


def latest(cleaned: DataFrame) -> DataFrame:
    return keep_latest(cleaned.where(all_pass(id_rules())), ["card_id"], ["landed_at", "file_name"])


# ---- card change events -----------------------------------------------------------------------

CHANGE_COLUMNS = ["event_id", "entity", "operation", "card_id", "customer_id", "account_id", "old_status", "new_status",
                  "card_type", "network", "batch_id", "source_system", "event_ts", "change_ts", "file_name", "landed_at"]


def card_events(changes: DataFrame) -> DataFrame:
    return changes.where(F.lower(strip("entity")) == "card")


def clean_changes(events: DataFrame) -> DataFrame:
    t = blank_to_null
    return events.select(
        t("event_id").alias("event_id"),
        F.lower(t("entity")).alias("entity"),
        F.lower(t("operation")).alias("operation"),
        t("card_id").alias("card_id"),
        t("customer_id").alias("customer_id"),
        t("account_id").alias("account_id"),
        F.upper(t("old_status")).alias("old_status"),
        F.upper(t("new_status")).alias("new_status"),
        F.upper(t("card_type")).alias("card_type"),
        F.upper(t("network")).alias("network"),
        t("batch_id").alias("batch_id"),
        t("source_system").alias("source_system"),
        parse_timestamp("event_timestamp").alias("event_ts"),
        parse_timestamp("change_timestamp").alias("change_ts"),
        "file_name", "landed_at",
    )


def change_rules():
    return [
        ("event_id_not_null", F.col("event_id").isNotNull()),
        ("card_id_not_null", F.col("card_id").isNotNull()),
        ("operation_valid", F.col("operation").isin(VALID_OPERATIONS)),
    ]


CHANGE_REASONS = ["event_id is NULL", "card_id is NULL", "invalid operation"]


def valid_changes(cleaned: DataFrame) -> DataFrame:
    return keep_earliest(cleaned.where(all_pass(change_rules())), ["event_id"], ["landed_at", "file_name"])


def quarantined_changes(cleaned: DataFrame) -> DataFrame:
    checks = [(~passes(r), reason) for (_, r), reason in zip(change_rules(), CHANGE_REASONS)]
    return cleaned.where(~all_pass(change_rules())).withColumn("quarantine_reason", reasons_all(checks))


def bronze_card(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_feed(raw_cards(spark, root), CARDS, run or RunInfo())


def silver_card(spark: SparkSession, root: str) -> DataFrame:
    return latest(clean(raw_cards(spark, root)))


def clean_card_cdc(spark: SparkSession, root: str) -> DataFrame:
    return valid_changes(clean_changes(card_events(read_table(spark, root, "change_events"))))


def quarantine_card_cdc(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_changes(clean_changes(card_events(read_table(spark, root, "change_events"))))
