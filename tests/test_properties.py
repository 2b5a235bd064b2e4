"""Property tests on generated rows (all values are made up for the tests)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.feeds import TRANSACTIONS
from ledgerline.operators.history import scd2
from ledgerline.plans import transactions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 1, 1)

events = st.lists(st.tuples(st.sampled_from(["K1", "K2"]), st.integers(0, 5),
                            st.sampled_from(["insert", "update", "delete"]), st.integers(0, 3)),
                  min_size=1, max_size=14)


def model_history(rows):
    """Brute-force Type 2 history: per key, one event per sequence (greatest id), versions to the next event."""
    out = []
    for key in sorted({r[0] for r in rows}):
        best = {}
        for i, (k, seq, op, val) in enumerate(rows):
            if k == key and (seq not in best or f"e{i:03d}" > best[seq][0]):
                best[seq] = (f"e{i:03d}", op, val)
        seqs = sorted(best)
        for j, seq in enumerate(seqs):
            _, op, val = best[seq]
            if op in ("insert", "update"):
                end = seqs[j + 1] if j + 1 < len(seqs) else None
                out.append((key, f"v{val}", seq, end))
    return sorted(out, key=lambda r: (r[0], r[2]))


@SETTINGS
@given(events)
def test_scd2_matches_model_and_never_overlaps(spark, rows):
    data = [(k, BASE + dt.timedelta(days=seq, hours=seq), f"e{i:03d}", op, f"v{val}") for i, (k, seq, op, val) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq timestamp, eid string, op string, v string")
    got = scd2(df, "k", "seq", "eid", "op", ["k", "v"], F.to_date("seq")).collect()
    to_seq = lambda t: None if t is None else (t - BASE).days
    got = sorted(((r["k"], r["v"], to_seq(r["__START_AT"]), to_seq(r["__END_AT"])) for r in got), key=lambda r: (r[0], r[2]))
    assert got == model_history(rows)
    for key in {r[0] for r in got}:
        versions = [r for r in got if r[0] == key]
        assert sum(1 for r in versions if r[3] is None) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a[3] is not None and a[3] <= b[2]


# made-up dirty transaction values: padding, case, blanks, placeholders and unparseable numbers
text = st.sampled_from([None, "", " ", "\tT1 ", "T2", "NULL", "abc"])
times = st.sampled_from([None, "", "2024-01-01 10:00:00", " 2024-01-02 11:00:00\t", "2024-02-30 10:00:00", "05/01/2024 10:00"])
amounts = st.sampled_from([None, "", "0", "0.01", " 12.50 ", "-5", "12,500.00", "₹450", "1e3", "abc"])
kinds = st.sampled_from([None, "deposit", " WITHDRAWAL", "upi\t", "REFUND", "Cheque"])
statuses = st.sampled_from([None, "success", "FAILED ", "PENDING"])
flags = st.sampled_from([None, "true", "Yes", "0", "maybe"])
txn_rows = st.lists(st.tuples(text, text, text, times, kinds, amounts, statuses, flags, st.integers(0, 3)), min_size=1, max_size=25)


@SETTINGS
@given(txn_rows)
def test_quarantine_and_valid_rows_partition_the_input(spark, rows):
    data = [(tid, acc, cus, ts, kind, amt, "INR", None, "UPI", "B1", status, "1.00", flag, f"f{n}", BASE + dt.timedelta(minutes=n))
            for tid, acc, cus, ts, kind, amt, status, flag, n in rows]
    schema = ", ".join(f"{c} string" for c in TRANSACTIONS.columns) + ", file_name string, landed_at timestamp"
    cleaned = transactions.clean(spark.createDataFrame(data, schema))
    valid = cleaned.where(transactions.is_valid()).count()
    quarantined = transactions.quarantine_from_clean(cleaned)
    assert valid + quarantined.count() == len(rows)
    assert quarantined.where(F.col("quarantine_reason") == "").count() == 0
    # cleaning the cleaned values again (as text) changes nothing
    as_text = cleaned.select(*[F.col(c).cast("string").alias(c) if c != "landed_at" else F.col(c) for c in cleaned.columns])
    assert Counter(map(tuple, transactions.clean(as_text).collect())) == Counter(map(tuple, cleaned.collect()))
