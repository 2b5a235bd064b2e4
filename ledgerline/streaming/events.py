"""Events read as a stream: late and repeated rows dropped, alerts appended once.

Spark's watermark trails the newest event time of earlier triggers by the allowed lateness.
Rows at or before it are late.  It also bounds what the stream remembers: a repeated delivery
keeps its event time, so once an id has left the state, its repeats are late themselves.

With one landing a trigger, the rows kept are those of the batch datasets.  A trigger that takes
several landings treats them as one and drops fewer rows as late.  Alerts read the table of kept
rows as a second stream.  Results that need complete windows (days, minutes) are written when the
watermark passes the end of the window; those still open come with a later run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import all_pass
from ledgerline.plans import logins, transactions

KEPT_PROGRESS = "spark.sql.streaming.numRecentProgressUpdates"
# With several stateful steps allowed, Spark finds rows late by the watermark of one trigger before.
SEVERAL_STEPS = "spark.sql.streaming.statefulOperator.allowMultiple"


@dataclass(frozen=True)
class EventFeed:
    """How the raw rows of an event feed are cleaned, told apart and dated."""

    clean: Callable[[DataFrame], DataFrame]
    valid: Callable[[], Column]
    key: str
    time_col: str
    lateness_seconds: int


TRANSACTION_EVENTS = EventFeed(transactions.clean, transactions.is_valid, "transaction_id", "transaction_timestamp",
                               transactions.LATENESS_SECONDS)
LOGIN_EVENTS = EventFeed(logins.clean, lambda: all_pass(logins.required_rules()), "login_id", "login_timestamp",
                         logins.LATENESS_SECONDS)


def read_landings(spark: SparkSession, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The files of a landed Parquet table as a stream, oldest first."""
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table)


def on_time_once(raw: DataFrame, feed: EventFeed, only_valid: bool = False) -> DataFrame:
    """Cleaned rows of the stream ``raw`` that are not late, each id once.

    Rows without an id are all kept.  With ``only_valid``, rows that break a validity rule are
    removed first and do not move the watermark.
    """
    rows = feed.clean(raw)
    if only_valid:
        rows = rows.where(feed.valid())
    alone = F.when(F.col(feed.key).isNull(), F.expr("uuid()"))
    return (rows.withColumn("_alone", alone)
                .withWatermark(feed.time_col, f"{feed.lateness_seconds} seconds")
                .dropDuplicatesWithinWatermark([feed.key, "_alone"]).drop("_alone"))


def failed_login_alerts(unique_logins: DataFrame) -> DataFrame:
    """Customers with too many failed logins in a UTC day; a day's alerts come when the day has closed."""
    return logins.failed_login_bursts(unique_logins.withWatermark("login_timestamp", f"{logins.LATENESS_SECONDS} seconds"))


def velocity_alerts(unique_transactions: DataFrame) -> DataFrame:
    """Transactions that complete a burst of one account, as ``transactions.velocity`` finds them.

    Each transaction meets those of the 60 seconds before it.  Both sides are keyed by account
    and clock minute, so a busy account is spread over tasks; each side's rows leave the state
    when the watermark has passed their window.
    """
    unique_transactions = unique_transactions.withWatermark("transaction_timestamp", f"{transactions.LATENESS_SECONDS} seconds")
    width = transactions.VELOCITY_WINDOW_SECONDS
    minute = F.floor(F.unix_seconds("transaction_timestamp") / width)
    own = unique_transactions.select("transaction_id", "account_id", "transaction_timestamp", minute.alias("minute"))
    before = unique_transactions.select(
        F.col("account_id").alias("_account"), F.col("transaction_timestamp").alias("_time"),
        F.explode(F.array(minute, minute + 1)).alias("_minute"))
    window = F.make_interval(secs=F.lit(width))
    met = own.join(before, (F.col("account_id") == F.col("_account")) & (F.col("minute") == F.col("_minute"))
                   & (F.col("_time") >= F.col("transaction_timestamp") - window)
                   & (F.col("_time") <= F.col("transaction_timestamp")))
    counts = met.groupBy("transaction_id", "account_id", "transaction_timestamp").agg(
        F.count(F.lit(1)).alias("transactions_in_window"))
    return counts.where(F.col("transactions_in_window") >= transactions.VELOCITY_COUNT).withColumn(
        "alert_type", F.lit("VELOCITY"))


def append_new(stream: DataFrame, table: str, checkpoint: str, several_steps: bool = False) -> int:
    """Append what new files add to ``stream`` to a Parquet table, each row once, and return the number of late rows dropped.

    The table's own log and the checkpoint make a run that stopped continue without loss or repeats.
    ``several_steps`` is needed for streams that join or count after another stateful step.
    """
    spark = stream.sparkSession
    settings = {KEPT_PROGRESS: "100000", SEVERAL_STEPS: str(several_steps).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (stream.writeStream.format("parquet").outputMode("append").option("path", table)
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return sum(state["numRowsDroppedByWatermark"] for step in query.recentProgress for state in step["stateOperators"])
