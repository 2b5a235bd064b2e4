"""Change events of the four entities: landing slices and usable events.

All entities share one change feed.  An event is *usable* for history when
its operation is insert, update or delete, its key is present and its
sequence parses; a repeated event id counts once (earliest delivery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import (ACCOUNT_CHANGES, CARD_CHANGES, CHANGE_FEED, CUSTOMER_CHANGES, LOAN_CHANGES,
                              VALID_OPERATIONS, ChangeFeed)
from ledgerline.functions.parse import parse_double, parse_timestamp
from ledgerline.functions.text import blank_to_null, strip
from ledgerline.operators.dedup import keep_earliest_nonnull_keys
from ledgerline.operators.landing import entity_of, land_changes
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table

# Account events are sequenced by their batch id: ten digits, yyyyMMddHH.
BATCH_ID_PATTERN = r"^[0-9]{10}$"


def raw_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANGE_FEED)


def of_entity(changes: DataFrame, entity: str) -> DataFrame:
    return changes.where(entity_of() == F.lit(entity))


def once_per_event(events: DataFrame) -> DataFrame:
    return keep_earliest_nonnull_keys(events, "event_id", ["landed_at", "file_name"])


def customer_events(changes: DataFrame) -> DataFrame:
    """Usable customer events, a repeated event id counted once."""
    return once_per_event(usable_customer_events(changes))


def usable_customer_events(changes: DataFrame) -> DataFrame:
    ev = of_entity(changes, "customer").select(
        strip("event_id").alias("event_id"),
        F.lower(strip("operation")).alias("operation"),
        blank_to_null("customer_id").alias("customer_id"),
        F.lower(strip("attribute")).alias("attribute"),
        strip("new_value").alias("new_value"),
        parse_timestamp("change_timestamp").alias("change_ts"),
        parse_timestamp("event_timestamp").alias("event_ts"),
        "file_name", "landed_at")
    usable = ev.where(F.col("operation").isin(VALID_OPERATIONS) & F.col("customer_id").isNotNull()
                      & F.col("change_ts").isNotNull())
    return usable


def account_events(changes: DataFrame) -> DataFrame:
    """Usable account events, a repeated event id counted once."""
    return once_per_event(usable_account_events(changes))


def usable_account_events(changes: DataFrame) -> DataFrame:
    ev = of_entity(changes, "account").select(
        strip("event_id").alias("event_id"),
        entity_of().alias("entity"),
        F.lower(strip("operation")).alias("operation"),
        blank_to_null("account_id").alias("account_id"),
        strip("batch_id").alias("batch_id"),
        "file_name", "landed_at")
    usable = ev.where(F.col("operation").isin(VALID_OPERATIONS) & F.col("account_id").isNotNull()
                      & F.coalesce(F.col("batch_id").rlike(BATCH_ID_PATTERN), F.lit(False)))
    return usable


def card_events(changes: DataFrame) -> DataFrame:
    """Usable card events, a repeated event id counted once."""
    return once_per_event(usable_card_events(changes))


def usable_card_events(changes: DataFrame) -> DataFrame:
    t = blank_to_null
    ev = of_entity(changes, "card").select(
        t("event_id").alias("event_id"),
        F.lower(t("operation")).alias("operation"),
        t("card_id").alias("card_id"),
        t("customer_id").alias("customer_id"),
        t("account_id").alias("account_id"),
        F.upper(t("card_type")).alias("card_type"),
        F.upper(t("network")).alias("network"),
        F.upper(t("new_status")).alias("new_status"),
        parse_timestamp("change_timestamp").alias("change_ts"),
        parse_timestamp("event_timestamp").alias("event_ts"),
        "file_name", "landed_at")
    usable = ev.where(F.col("operation").isin(VALID_OPERATIONS) & F.col("card_id").isNotNull()
                      & F.col("change_ts").isNotNull())
    return usable


def loan_events(changes: DataFrame) -> DataFrame:
    """Usable loan events, a repeated event id counted once."""
    return once_per_event(usable_loan_events(changes))


def usable_loan_events(changes: DataFrame) -> DataFrame:
    t = blank_to_null
    ev = of_entity(changes, "loan").select(
        t("event_id").alias("event_id"),
        entity_of().alias("entity"),
        F.lower(t("operation")).alias("operation"),
        t("loan_id").alias("loan_id"),
        t("customer_id").alias("customer_id"),
        parse_double("new_balance").alias("new_balance"),
        F.upper(t("new_status")).alias("new_status"),
        t("batch_id").alias("batch_id"),
        t("source_system").alias("source_system"),
        parse_timestamp("event_timestamp").alias("event_ts"),
        parse_timestamp("change_timestamp").alias("change_ts"),
        "file_name", "landed_at")
    usable = ev.where(F.col("operation").isin(VALID_OPERATIONS) & F.col("loan_id").isNotNull()
                      & F.col("change_ts").isNotNull())
    return usable


def history_rejects(changes: DataFrame, feed: ChangeFeed, sequence: str = "change_timestamp") -> DataFrame:
    """Events of ``feed`` that cannot enter history: no key or no parseable sequence."""
    ev = of_entity(changes, feed.entity)
    if feed is ACCOUNT_CHANGES:
        seq_ok = F.coalesce(strip("batch_id").rlike(BATCH_ID_PATTERN), F.lit(False))
    else:
        seq_ok = parse_timestamp(sequence).isNotNull()
    key_ok = blank_to_null(feed.key).isNotNull()
    reason = F.concat_ws(", ", F.when(~key_ok, F.lit(f"{feed.key} is NULL")), F.when(~seq_ok, F.lit("invalid sequence")))
    return ev.where(~(key_ok & seq_ok)).withColumn("quarantine_reason", reason)


# ---- landing of the change feed, one slice per entity -----------------------------------------

def bronze_customer_cdc(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_changes(raw_changes(spark, root), CUSTOMER_CHANGES, run or RunInfo())


def bronze_account_cdc(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_changes(raw_changes(spark, root), ACCOUNT_CHANGES, run or RunInfo())


def bronze_card_cdc(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_changes(raw_changes(spark, root), CARD_CHANGES, run or RunInfo())


def bronze_loan_cdc(spark: SparkSession, root: str, run: RunInfo | None = None) -> DataFrame:
    return land_changes(raw_changes(spark, root), LOAN_CHANGES, run or RunInfo())
