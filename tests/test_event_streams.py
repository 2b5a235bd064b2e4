"""Streaming deduplication and alerts against the batch datasets, one landing a trigger."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.feeds import TRANSACTIONS
from ledgerline.plans import transactions
from ledgerline.streaming import events

START = dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc)


def land(spark, folder, columns, landings, first=0):
    """One Parquet file for each landing (made-up rows as dicts), in landing order."""
    schema = ", ".join(f"{c} string" for c in columns) + ", file_name string, landed_at timestamp"
    for number, rows in enumerate(landings, first):
        landed = START + dt.timedelta(minutes=30 * number)
        values = [tuple(row.get(c) for c in columns) + (f"f{number:03}", landed) for row in rows]
        spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(autouse=True)
def small_state(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def transaction_landings():
    rng = random.Random(4)
    made, landings = [], []
    for number in range(5):
        rows = []
        for i in range(90):
            late = rng.choice([0, 0, 0, 5, 9, 40, 90])
            time = START + dt.timedelta(minutes=30 * number - late, seconds=rng.randrange(45))
            rows.append({"transaction_id": f"T{number}-{i}", "account_id": rng.choice(["A", "A", "B"]), "customer_id": "C",
                         "transaction_timestamp": time.strftime("%Y-%m-%d %H:%M:%S"), "transaction_type": "upi", "amount": "5",
                         "transaction_status": "SUCCESS"})
        rows += rng.sample(made, min(len(made), 12)) + rows[:3]
        rows += [dict(rows[0], transaction_id=None)] * 2 + [dict(rows[1], transaction_id=f"N{number}", transaction_timestamp="?")]
        made += rows[:90]
        landings.append(rows)
    return landings


def test_repeats_and_late_rows_are_dropped_as_in_batch(spark, tmp_path, transaction_landings):
    landed, table, checkpoint = (str(tmp_path / name) for name in ("landed", "unique", "checkpoint"))
    late = 0
    for first, last in ((0, 2), (2, 5)):  # the second run continues the first
        land(spark, landed, TRANSACTIONS.columns, transaction_landings[first:last], first)
        late += events.append_new(events.on_time_once(events.read_landings(spark, landed, 1), events.TRANSACTION_EVENTS), table, checkpoint)
    cleaned = transactions.clean(spark.read.parquet(landed))
    expected = transactions.stream_dedup_from_clean(cleaned)
    values = [c for c in cleaned.columns if c not in ("file_name", "landed_at")]
    assert rows_of(spark.read.parquet(table).select(values)) == rows_of(expected.select(values))
    flagged = transactions.flag_late(cleaned, "transaction_timestamp", "landed_at", transactions.LATENESS_SECONDS)
    assert late == flagged.where("_late").count() > 0


def test_velocity_alerts_match_the_batch_rule(spark, tmp_path, transaction_landings):
    landed, silver = str(tmp_path / "landed"), str(tmp_path / "silver")
    closing = {"transaction_id": "last", "account_id": "Z", "customer_id": "C", "transaction_timestamp": "2024-01-09 00:00:00",
               "transaction_type": "UPI", "amount": "1", "transaction_status": "SUCCESS"}
    land(spark, landed, TRANSACTIONS.columns, [*transaction_landings, [closing]])
    unique = events.on_time_once(events.read_landings(spark, landed, 1), events.TRANSACTION_EVENTS, only_valid=True)
    events.append_new(unique, silver, str(tmp_path / "first"))
    alerts = events.velocity_alerts(events.read_landings(spark, silver))
    assert events.append_new(alerts, str(tmp_path / "alerts"), str(tmp_path / "second"), several_steps=True) == 0
    expected = transactions.velocity(transactions.silver_from_clean(transactions.clean(spark.read.parquet(landed))))
    found = spark.read.parquet(str(tmp_path / "alerts"))
    assert rows_of(found) == rows_of(expected) and found.count() > 0
