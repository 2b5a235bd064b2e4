"""Hand-built rows at every threshold and NULL case.

All ids, names and values below are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.feeds import TRANSACTIONS
from ledgerline.operators.dedup import keep_earliest, keep_latest
from ledgerline.operators.history import scd2
from ledgerline.operators.landing import land_feed
from ledgerline.operators.neighbours import with_neighbour
from ledgerline.plans import customers, kyc, loans, marts, transactions
from ledgerline.runtime import RunInfo

T = lambda s: dt.datetime.fromisoformat(s)


def txn_row(tid, ts, amount="10.00", landed="2024-01-01 10:00:00", file="f1", ttype="DEPOSIT", status="SUCCESS",
            flag="false"):
    return (tid, "ACC1", "CUS1", ts, ttype, amount, "INR", None, "UPI", "BR1", status, "100.00", flag, file, T(landed))


TXN_SCHEMA = ", ".join(f"{c} string" for c in TRANSACTIONS.columns) + ", file_name string, landed_at timestamp"


def test_landing_types_and_rescue(spark):
    rows = [txn_row("T1", "2024-01-01 09:00:00", amount="abc", flag="Yes"),
            txn_row("T2", " 2024-01-01 09:00:00\t", amount=" ", flag="0"),
            txn_row("T3", "2024-02-30 10:00:00", amount="12,500.00", flag="maybe")]
    out = land_feed(spark.createDataFrame(rows, TXN_SCHEMA), TRANSACTIONS, RunInfo()).orderBy("transaction_id").collect()
    assert out[0].amount is None and out[0].fraud_flag is True
    assert out[0]._rescued_data == '{"amount":"abc"}'
    assert out[1].amount is None and out[1]._rescued_data is None and out[1].fraud_flag is False
    assert out[1].transaction_timestamp == T("2024-01-01 09:00:00")
    assert out[2]._rescued_data == '{"transaction_timestamp":"2024-02-30 10:00:00","amount":"12,500.00","fraud_flag":"maybe"}'
    assert len({r.pipeline_run_id for r in out}) == 1


def test_late_and_repeated_transactions(spark):
    rows = [txn_row("a", "2024-01-01 10:00:00", landed="2024-01-01 10:00:00", file="f1"),
            txn_row("b", "2024-01-01 12:00:00", landed="2024-01-01 12:00:00", file="f2"),
            txn_row("c", "2024-01-01 12:01:00", landed="2024-01-01 12:01:00", file="f3"),
            txn_row("d", "2024-01-01 10:05:00", landed="2024-01-01 12:05:00", file="f4"),
            txn_row("a", "2024-01-01 12:02:00", landed="2024-01-01 12:05:00", file="f4")]
    cleaned = transactions.clean(spark.createDataFrame(rows, TXN_SCHEMA))
    silver = {r.transaction_id: r for r in transactions.silver_from_clean(cleaned).collect()}
    assert set(silver) == {"a", "b", "c"}
    assert silver["a"].transaction_timestamp == T("2024-01-01 10:00:00")
    assert transactions.late_rows_from_clean(cleaned).collect()[0].transaction_id == "d"


def test_quarantine_is_the_exact_complement(spark):
    rows = [txn_row("ok", "2024-01-01 10:00:00", amount="0.01"),
            txn_row("zero", "2024-01-01 10:00:00", amount="0"),
            txn_row("nostatus", "2024-01-01 10:00:00", status=None),
            txn_row("refund", "2024-01-01 10:00:00", ttype="REFUND"),
            txn_row(None, None, amount=None)]
    cleaned = transactions.clean(spark.createDataFrame(rows, TXN_SCHEMA))
    q = {r.transaction_id: r.quarantine_reason for r in transactions.quarantine_from_clean(cleaned).collect()}
    assert set(q) == {"zero", "nostatus", "refund", None}
    assert q["zero"] == "amount must be positive"
    assert q["nostatus"] == "invalid transaction_status"
    assert q[None] == "transaction_id is NULL, transaction_timestamp is NULL, amount must be positive"
    assert transactions.silver_from_clean(cleaned).count() == 1


def test_scd2_delete_reinsert_and_late_update(spark):
    # insert at 1, update at 3, delete at 5, insert at 7, then a late update at 2
    ev = [("K", T("2024-01-01 00:00:01"), "e1", "insert", "v1"),
          ("K", T("2024-01-01 00:00:03"), "e2", "update", "v3"),
          ("K", T("2024-01-01 00:00:05"), "e3", "delete", None),
          ("K", T("2024-01-01 00:00:07"), "e4", "insert", "v7"),
          ("K", T("2024-01-01 00:00:02"), "e5", "update", "v2"),
          ("K", T("2024-01-01 00:00:07"), "e0", "update", "tie-loses")]
    df = spark.createDataFrame(ev, "k string, seq timestamp, eid string, op string, v string")
    out = scd2(df, "k", "seq", "eid", "op", ["k", "v"], F.to_date("seq")).orderBy("__START_AT").collect()
    got = [(r["v"], r["__START_AT"].second, r["__END_AT"].second if r["__END_AT"] else None) for r in out]
    assert got == [("v1", 1, 2), ("v2", 2, 3), ("v3", 3, 5), ("v7", 7, None)]


def test_neighbour_matches_plain_window(spark):
    rnd = random.Random(7)
    rows = [(f"C{rnd.randint(0, 3)}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)),
             f"L{i:04d}", rnd.random()) for i in range(400)]
    df = spark.createDataFrame(rows, "c string, ts timestamp, id string, x double")
    got = with_neighbour(df, ["c"], ["ts", "id"], F.to_date("ts"), ["ts", "x"], "prev_", "previous")
    w = Window.partitionBy("c").orderBy("ts", "id")
    want = df.select("*", F.lag("ts").over(w).alias("prev_ts"), F.lag("x").over(w).alias("prev_x"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    got_next = with_neighbour(df, ["c"], ["ts", "id"], F.to_date("ts"), ["id"], "next_", "next")
    want_next = df.select("*", F.lead("id").over(w).alias("next_id"))
    assert sorted(got_next.collect()) == sorted(want_next.select(*got_next.columns).collect())


def test_keep_latest_and_earliest_match_row_number(spark):
    rnd = random.Random(3)
    rows = [(f"K{rnd.randint(0, 20)}", T("2024-01-01 00:00:00") + dt.timedelta(days=rnd.randint(0, 3)),
             f"f{rnd.randint(0, 2)}", rnd.choice([None, "x", "y"]), rnd.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, landed_at timestamp, file_name string, a string, b int")
    w_late = Window.partitionBy("k").orderBy(F.desc("landed_at"), F.desc("file_name"), F.asc_nulls_first("a"), "b")
    want = df.withColumn("rn", F.row_number().over(w_late)).where("rn = 1").drop("rn")
    assert sorted(keep_latest(df, ["k"], ["landed_at", "file_name"]).collect()) == sorted(want.collect())
    w_early = Window.partitionBy("k").orderBy("landed_at", "file_name", F.asc_nulls_first("a"), "b")
    want = df.withColumn("rn", F.row_number().over(w_early)).where("rn = 1").drop("rn")
    assert sorted(keep_earliest(df, ["k"], ["landed_at", "file_name"]).collect()) == sorted(want.collect())


def test_velocity_matches_brute_force(spark):
    rnd = random.Random(11)
    base = T("2024-01-01 10:00:00")
    rows = [(f"T{i}", f"A{rnd.randint(0, 1)}", "C", base + dt.timedelta(seconds=rnd.randint(0, 300))) for i in range(300)]
    df = spark.createDataFrame(rows, "transaction_id string, account_id string, customer_id string, transaction_timestamp timestamp")
    got = {r.transaction_id: r.transactions_in_window for r in transactions.velocity(df).collect()}
    want = {}
    for tid, acc, _, ts in rows:
        n = sum(1 for _, a2, _, t2 in rows if a2 == acc and ts - dt.timedelta(seconds=60) <= t2 <= ts)
        if n >= transactions.VELOCITY_COUNT:
            want[tid] = n
    assert got == want and want


def test_kyc_compliance_example(spark):
    rows = [("K1", "C1", "PAN", "VERIFIED"), ("K2", "C1", "AADHAAR", "VERIFIED"), ("K3", "C2", "PAN", "VERIFIED"),
            ("K4", "C2", "AADHAAR", "PENDING"), ("K5", "C3", "PAN", "REJECTED")]
    raw = spark.createDataFrame([(k, c, d, None, None, None, None, s, "f", T("2024-01-01 00:00:00")) for k, c, d, s in rows],
                                "kyc_id string, customer_id string, document_type string, pan_number string, aadhaar_number string, verification_date string, verified_by string, status string, file_name string, landed_at timestamp")
    s = kyc.compliance_summary(kyc.customer_status(kyc.latest_valid(kyc.clean(raw)))).collect()[0]
    assert (s.total_customers, s.verified_customers, s.pending_customers, s.rejected_customers,
            s.fully_compliant_customers) == (3, 2, 1, 1, 1)
    assert (s.pan_verification_rate, s.aadhaar_verification_rate, s.full_compliance_rate) == (66.67, 33.33, 33.33)
    empty = kyc.compliance_summary(kyc.customer_status(kyc.latest_valid(kyc.clean(raw.limit(0))))).collect()[0]
    assert empty.total_customers == 0 and empty.verified_customers is None and empty.full_compliance_rate == 0.0


def test_customer_profile_bands_and_leap_birthday(spark):
    hist = spark.createDataFrame(
        [("C1", dt.date(2000, 2, 29), None, "ACTIVE"), ("C2", dt.date(2000, 2, 29), 499999.0, "ACTIVE"),
         ("C3", None, 500000.0, None), ("C4", None, 1500000.0, "ACTIVE"), ("C5", None, 3000000.0, "ACTIVE")],
        "customer_id string, dob date, annual_income double, customer_status string")
    for c in customers.CUSTOMERS.columns:
        if c not in hist.columns:
            hist = hist.withColumn(c, F.lit(None).cast("string"))
    hist = hist.withColumn("__START_AT", F.lit(T("2024-01-01 00:00:00"))).withColumn("__END_AT", F.lit(None).cast("timestamp"))
    out = {r.customer_id: r for r in marts.profile(hist, dt.date(2023, 2, 28)).collect()}
    assert out["C1"].age == 23 and out["C1"].income_category == "UNKNOWN"
    assert [out[c].income_category for c in ["C2", "C3", "C4", "C5"]] == ["LOW", "MEDIUM", "HIGH", "VERY_HIGH"]
    assert out["C3"].customer_active_flag is None and out["C2"].customer_active_flag is True
    assert out["C1"].customer_name == ""
    assert marts.profile(hist, dt.date(2024, 2, 28)).where("customer_id = 'C1'").collect()[0].age == 23


def test_loan_bands(spark):
    rows = [("L1", 2.99, 0, 0, "ACTIVE"), ("L2", 3.0, 40, 60, "ACTIVE"), ("L3", 5.0, 75, 25, "ACTIVE"),
            ("L4", 1.0, 75, 25, "DEFAULTED")]
    df = spark.createDataFrame(rows, "loan_id string, loan_to_income_ratio double, paid_emi int, remaining_emi int, status string")
    df = (df.withColumn("loan_amount", F.lit(100.0)).withColumn("outstanding_balance", F.lit(50.0))
            .withColumn("interest_rate", F.lit(1.0)).withColumn("tenure_years", F.lit(None).cast("int"))
            .withColumn("sanction_date", F.lit(dt.date(2024, 3, 1))))
    out = {r.loan_id: r for r in loans.performance(df, dt.date(2024, 4, 1)).collect()}
    assert [out[k].risk_category for k in ["L1", "L2", "L3", "L4"]] == ["LOW", "MEDIUM", "HIGH", "HIGH"]
    assert [out[k].loan_performance for k in ["L1", "L2", "L3", "L4"]] == ["AT_RISK", "WATCH", "GOOD", "CRITICAL"]
    assert out["L1"].loan_age_days == 31 and out["L1"].loan_outstanding_pct == 50.0
