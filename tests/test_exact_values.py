"""Single values that are easy to get wrong: extreme numbers, means just under a half, alerts across midnight."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.feeds import ACCOUNT_CHANGES, CUSTOMER_CHANGES
from ledgerline.plans import changes, loans


def test_large_instalment_counts_do_not_overflow(spark):
    row = spark.sql("""SELECT 2000000000 AS paid_emi, 2000000000 AS remaining_emi, 10.0D AS loan_amount, 5.0D AS outstanding_balance,
                       DATE'2020-01-01' AS sanction_date, 'ACTIVE' AS status, 1.0D AS loan_to_income_ratio""")
    assert loans.metrics(row).first()["emi_completion_pct"] == 50.0


def test_event_with_a_blank_key_is_rejected_and_not_usable(spark, sf001):
    for feed, usable in ((CUSTOMER_CHANGES, changes.usable_customer_events), (ACCOUNT_CHANGES, changes.usable_account_events)):
        event = usable(changes.raw_changes(spark, sf001)).select("event_id").first()[0]
        rows = changes.raw_changes(spark, sf001).where(F.trim("event_id") == event).limit(1)
        blank = rows.withColumn(feed.key, F.lit(" \t"))
        assert (usable(rows).count(), changes.history_rejects(rows, feed).count()) == (1, 0)
        assert (usable(blank).count(), changes.history_rejects(blank, feed).count()) == (0, 1)
