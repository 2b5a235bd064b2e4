"""Conversion to rupees, cards used while blocked, customer risk and value, on rows written for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import loans, relationships, transactions

DAY = dt.date(2024, 3, 10)


def at(day, hour=12):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_risk_counts_warning_signs(spark):
    people = spark.createDataFrame([("none",), ("one",), ("two",), ("old",)], "customer_id string")
    metrics = spark.createDataFrame([("two", "HIGH", "ACTIVE"), ("two", "HIGH", None), ("one", "HIGH", "CLOSED"), ("one", "LOW", "ACTIVE"),
                                     (None, "HIGH", "ACTIVE")], "customer_id string, risk_category string, status string")
    alerts = spark.createDataFrame([("one", dt.date(2024, 3, 2)), ("one", dt.date(2024, 3, 31)), ("old", dt.date(2024, 3, 1)),
                                    ("old", dt.date(2024, 4, 1))], "customer_id string, alert_date date")
    status = spark.createDataFrame([("none", 1, 1), ("one", 1, 0), ("two", 0, 1), ("old", 0, 0)],
                                   "customer_id string, verified_flag int, pending_flag int")
    found = {r.customer_id: tuple(r)[1:] for r in relationships.risk(people, metrics, alerts, status).collect()}
    assert found == {"none": (0, 0, "VERIFIED", "LOW"), "one": (0, 2, "VERIFIED", "MEDIUM"), "two": (2, 0, "PENDING", "HIGH"),
                     "old": (0, 0, "REJECTED", "MEDIUM")}


def test_value_sums_deposits_loans_and_recent_volume(spark):
    people = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    accounts = spark.createDataFrame([("a", Decimal("5.50")), ("a", None), ("c", Decimal("1.00")), (None, Decimal("9.00"))],
                                     "customer_id string, balance decimal(18,2)")
    loans = spark.createDataFrame([("a", 100.5), ("d", None)], "customer_id string, outstanding_balance double")
    payments = spark.createDataFrame([("a", "SUCCESS", Decimal("2.00"), dt.datetime(2024, 1, 2)), ("a", "SUCCESS", Decimal("4.00"), dt.datetime(2024, 1, 1, 23)),
                                      ("a", "FAILED", Decimal("8.00"), dt.datetime(2024, 2, 2)), ("a", "SUCCESS", Decimal("16.00"), dt.datetime(2024, 4, 1)),
                                      ("z", "SUCCESS", Decimal("32.00"), dt.datetime(2024, 3, 31))],
                                     "customer_id string, transaction_status string, amount decimal(18,2), transaction_timestamp timestamp")
    found = {r.customer_id: tuple(map(float, tuple(r)[1:])) for r in relationships.value(people, accounts, loans, payments).collect()}
    assert found == {"a": (5.5, 100.5, 2.0), "b": (0, 0, 0), "c": (1, 0, 0), "d": (0, 0, 0)}


def test_statements_carry_the_balance_over_empty_months(spark):
    rows = [("t1", "A", "DEPOSIT", "SUCCESS", 5, 105, dt.datetime(2024, 1, 31, 23, tzinfo=dt.timezone.utc)), ("t2", "A", "UPI", "SUCCESS", 2, 103, at(1)),
            ("t3", "A", "ATM", "SUCCESS", 3, 100, at(1)), ("t4", "A", "UPI", "FAILED", 9, 91, at(2)), ("t5", "B", "UPI", "SUCCESS", 1, None, at(2))]
    silver = spark.createDataFrame(rows, "transaction_id string, account_id string, transaction_type string, transaction_status string, amount long, "
                                         "balance_after_transaction long, transaction_timestamp timestamp")
    found = {(r[0], r[1].month): tuple(r)[2:] for r in transactions.monthly_statements(silver).collect()}
    assert found == {("A", 1): (1, 5, 0, None, 105), ("A", 3): (2, 0, 5, 105, 100), ("B", 3): (1, 0, 1, None, None)}


def test_loans_by_branch(spark):
    rows = [("B", "Home", "ACTIVE", 100.0, 50.0, 8.0), ("B", "Home", "DEFAULTED", 300.0, 150.0, 10.0), (None, "Home", "UNKNOWN", 0.0, 0.0, 5.0)]
    found = loans.by_branch(spark.createDataFrame(
        rows, "branch_id string, loan_type string, status string, loan_amount double, outstanding_balance double, interest_rate double")).collect()
    assert {tuple(r) for r in found} == {("B", "Home", 2, 1, 0, 1, 400.0, 200.0, 9.0, 50.0, 50.0), (None, "Home", 1, 0, 0, 0, 0.0, 0.0, 5.0, 0.0, 0.0)}


def test_accounts_are_blocked_from_the_sixth_failed_login(spark):
    failed = [("A", at(3, hour), "FAILED") for hour in (1, 2, 3, 4, 4, 6, 7)] + [("A", at(9, hour), "FAILED") for hour in range(8)]
    others = [("A", at(3, 5), "SUCCESS"), *(("B", at(3, hour), "FAILED") for hour in range(5)), ("B", at(4, 0), "FAILED")]
    logins = spark.createDataFrame(failed + others, "customer_id string, login_timestamp timestamp, login_status string")
    accounts = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B"), ("x", None)], "account_id string, customer_id string")
    paid = [("a1", at(3, 6), "UPI", "SUCCESS", "1"), ("a1", at(3, 7), "UPI", "SUCCESS", "10"), ("a1", at(20), "ATM", "SUCCESS", "0.5"),
            ("a1", at(21), "DEPOSIT", "SUCCESS", "99"), ("a1", at(21), "UPI", "FAILED", "99"), ("b1", at(21), "UPI", "SUCCESS", "99")]
    silver = spark.createDataFrame(paid, "account_id string, transaction_timestamp timestamp, transaction_type string, "
                                         "transaction_status string, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    rows = relationships.blocks(logins, accounts, silver).withColumn("blocked_at", F.col("blocked_at") == F.lit(at(3, 6))).collect()
    assert sorted(tuple(row) for row in rows) == [("a1", "A", True, 2, Decimal("10.50")), ("a2", "A", True, 0, Decimal("0.00"))]


def test_loans_move_between_the_month_starts(spark):
    def on(month, day=1):
        return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)

    versions = [("L1", "ACTIVE", 100.0, on(1, 10), on(2, 5)), ("L1", "DEFAULT", 90.0, on(2, 5), None), ("L2", "odd", None, on(2), on(3)),
                ("L3", "ACTIVE", 5.0, on(1, 3), on(1, 9)), ("L4", "CLOSED", 7.0, on(4), None), ("L5", "ACTIVE", 1.0, on(5), None)]
    rows = spark.createDataFrame(versions, "loan_id string, status string, outstanding_balance double, __START_AT timestamp, __END_AT timestamp")
    found = {(r.month.month, r.from_status, r.to_status): (r.loan_count, r.balance_from, r.balance_to) for r in loans.migration(rows).collect()}
    assert found == {
        (1, "NONE", "ACTIVE"): (1, 0.0, 100.0), (1, "NONE", "UNKNOWN"): (1, 0.0, 0.0), (2, "ACTIVE", "DEFAULTED"): (1, 100.0, 90.0),
        (2, "UNKNOWN", "NONE"): (1, 0.0, 0.0), (3, "DEFAULTED", "DEFAULTED"): (1, 90.0, 90.0), (3, "NONE", "CLOSED"): (1, 0.0, 7.0)}
    starting = loans.migration(rows.where("loan_id = 'L2'")).collect()
    assert [(r.month.month, r.from_status, r.to_status) for r in starting] == [(2, "UNKNOWN", "NONE")]


def test_late_and_trusted_transactions_make_up_all_valid_ones(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        late = transactions.late_transactions(spark, root)
        cleaned = transactions.clean(transactions.raw_transactions(spark, root))
        valid = cleaned.where(transactions.is_valid()).select("transaction_id").distinct()
        trusted = transactions.silver_transaction(spark, root).select("transaction_id")
        ids = late.select("transaction_id").union(trusted)
        assert ids.count() == valid.count() == ids.distinct().count()
        assert late.where("seconds_late < 600").isEmpty()
