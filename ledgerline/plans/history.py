"""After-images of change events and the Type 2 histories built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import ACCOUNTS, CARDS, CUSTOMERS, LOANS
from ledgerline.operators.carry import carry_forward, set_flag
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.history import END, START, current_versions, scd2
from ledgerline.operators.neighbours import with_neighbour
from ledgerline.plans import accounts, cards, changes, customers, loans

# Day of a timestamp sequence, or of a yyyyMMddHH batch id: the bucket of the
# ordered windows over a key's events.
day_of_time = lambda c: F.to_date(F.col(c))
day_of_batch = lambda c: F.substring(F.col(c), 1, 8)


# ---- after-images ------------------------------------------------------------------------------

def customer_after_images(events: DataFrame, master: DataFrame) -> DataFrame:
    """Event key and metadata with the master's other columns (NULL when absent)."""
    attrs = [c for c in CUSTOMERS.columns if c != "customer_id"]
    m = master.select("customer_id", *attrs)
    return events.join(m, "customer_id", "left").select(
        "customer_id", *attrs,
        F.col("operation").alias("_operation"),
        F.col("change_ts").alias("_sequence_timestamp"),
        F.col("event_ts").alias("_event_timestamp"),
        F.col("event_id").alias("_event_id"))


def account_after_images(events: DataFrame, master: DataFrame) -> DataFrame:
    attrs = [c for c in ACCOUNTS.columns if c != "account_id"]
    m = master.select("account_id", *attrs)
    return events.join(m, "account_id", "left").select(
        "account_id", *attrs,
        F.col("operation").alias("_operation"),
        F.col("batch_id").alias("_batch_id"),
        F.col("event_id").alias("_event_id"),
        F.col("entity").alias("_entity"))


def card_after_images(events: DataFrame, master: DataFrame) -> DataFrame:
    """Event values win where present for ids, type, network and status."""
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in CARDS.columns])
    j = events.join(m, events["card_id"] == m["m_card_id"], "left")
    patched = {"account_id": "account_id", "customer_id": "customer_id", "card_type": "card_type",
               "network": "network", "status": "new_status"}
    cols = []
    for c in CARDS.columns:
        if c == "card_id":
            cols.append(F.col("card_id"))
        elif c in patched:
            cols.append(F.coalesce(F.col(patched[c]), F.col(f"m_{c}")).alias(c))
        else:
            cols.append(F.col(f"m_{c}").alias(c))
    return j.select(*cols,
                    F.col("operation").alias("_operation"),
                    F.col("change_ts").alias("_sequence_timestamp"),
                    F.col("event_ts").alias("_event_timestamp"),
                    F.col("event_id").alias("_event_id"))


def loan_after_images(events: DataFrame, master: DataFrame) -> DataFrame:
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in LOANS.columns])
    j = events.join(m, events["loan_id"] == m["m_loan_id"], "left")
    patched = {"customer_id": "customer_id", "outstanding_balance": "new_balance", "status": "new_status"}
    cols = []
    for c in LOANS.columns:
        if c == "loan_id":
            cols.append(F.col("loan_id"))
        elif c in patched:
            cols.append(F.coalesce(F.col(patched[c]), F.col(f"m_{c}")).alias(c))
        else:
            cols.append(F.col(f"m_{c}").alias(c))
    return j.select(*cols, "entity", "operation", "event_id", "batch_id", "source_system", "event_ts", "change_ts")


# ---- histories ---------------------------------------------------------------------------------

def customer_history(images: DataFrame) -> DataFrame:
    return scd2(images, "customer_id", "_sequence_timestamp", "_event_id", "_operation", CUSTOMERS.columns,
                day_of_time("_sequence_timestamp"))


def account_history(images: DataFrame) -> DataFrame:
    return scd2(images, "account_id", "_batch_id", "_event_id", "_operation", ACCOUNTS.columns,
                day_of_batch("_batch_id"))


def card_history(images: DataFrame) -> DataFrame:
    return scd2(images, "card_id", "_sequence_timestamp", "_event_id", "_operation", CARDS.columns,
                day_of_time("_sequence_timestamp"))


def loan_history(images: DataFrame) -> DataFrame:
    return scd2(images, "loan_id", "change_ts", "event_id", "operation", LOANS.columns,
                day_of_time("change_ts"), keep=["entity"])


def customer_full_history(master_deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """History seeded by every master delivery and patched by each event's attribute.

    Master deliveries are full-record inserts at their landing time; an event
    sets only the column its attribute names (an unknown attribute sets
    nothing); a delete closes the open version and clears carried values.
    Per key and time, master rows come first and only the event with the
    greatest event id counts.
    """
    attrs = [c for c in CUSTOMERS.columns if c != "customer_id"]
    seeds = master_deliveries.select(
        "customer_id", F.col("landed_at").alias("_time"), F.lit(0).alias("_rank"), F.lit(None).cast("string").alias("_eid"),
        F.lit("insert").alias("_op"), *attrs, *[F.lit(True).alias(set_flag(c)) for c in attrs])
    counted = (events.groupBy("customer_id", "change_ts")
                     .agg(F.max(F.struct("event_id", "operation", "attribute", "new_value")).alias("_e"))
                     .select("customer_id", F.col("change_ts").alias("_time"), F.lit(1).alias("_rank"),
                             F.col("_e.event_id").alias("_eid"), F.col("_e.operation").alias("_op"),
                             F.col("_e.attribute").alias("_attr"), F.col("_e.new_value").alias("_new")))
    is_delete = F.col("_op") == "delete"
    patches = counted.select(
        "customer_id", "_time", "_rank", "_eid", "_op",
        *[F.when(is_delete, F.lit(None)).otherwise(customers.clean_value(c, F.col("_new"))).alias(c) for c in attrs],
        *[(is_delete | F.coalesce(F.col("_attr") == c, F.lit(False))).alias(set_flag(c)) for c in attrs])
    records = seeds.unionByName(patches)
    carried = carry_forward(records, ["customer_id"], ["_time", "_rank", "_eid"], F.to_date("_time"), attrs)
    ordered = carried.withColumn("_pos", F.struct(F.col("_time").alias("t"), F.col("_rank").alias("r"),
                                                  F.col("_eid").alias("e")))
    with_next = with_neighbour(ordered, ["customer_id"], ["_pos"], F.to_date("_time"), ["_time"], "_next", "next")
    versions = with_next.where(F.col("_op").isin("insert", "update")
                               & (F.col("_next_time").isNull() | (F.col("_next_time") > F.col("_time"))))
    return versions.select(*CUSTOMERS.columns, F.col("_time").alias(START), F.col("_next_time").alias(END))


# ---- datasets over the landing tables --------------------------------------------------------

def _raw(spark, root):
    return changes.raw_changes(spark, root)


def after_image_customer(spark: SparkSession, root: str) -> DataFrame:
    return customer_after_images(changes.customer_events(_raw(spark, root)), customers.silver_customer(spark, root))


def after_image_account(spark: SparkSession, root: str) -> DataFrame:
    return account_after_images(changes.account_events(_raw(spark, root)), accounts.silver_account(spark, root))


def after_image_card(spark: SparkSession, root: str) -> DataFrame:
    return card_after_images(changes.card_events(_raw(spark, root)), cards.silver_card(spark, root))


def after_image_loan(spark: SparkSession, root: str) -> DataFrame:
    return loan_after_images(changes.loan_events(_raw(spark, root)), loans.silver_loan(spark, root))


def scd2_customer(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(after_image_customer(spark, root))


def scd2_account(spark: SparkSession, root: str) -> DataFrame:
    return account_history(after_image_account(spark, root))


def scd2_card(spark: SparkSession, root: str) -> DataFrame:
    return card_history(after_image_card(spark, root))


def scd2_loan(spark: SparkSession, root: str) -> DataFrame:
    return loan_history(after_image_loan(spark, root))


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    return current_versions(scd2_account(spark, root)).drop(END)


def scd2_full_history(spark: SparkSession, root: str) -> DataFrame:
    cleaned = customers.clean(customers.raw_customers(spark, root))
    deliveries = keep_latest(cleaned.where(F.col("customer_id").isNotNull()), ["customer_id", "landed_at"], ["file_name"])
    return customer_full_history(deliveries, changes.customer_events(_raw(spark, root)))
