"""Data-quality reports: rescued values per landed column, and pass/fail
counts of every named quality rule per dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import (ACCOUNT_CHANGES, BRONZE_TABLES, CARD_CHANGES, CHANGE_FEED, CUSTOMER_CHANGES, LOAN_CHANGES,
                              TYPED_FEEDS)
from ledgerline.operators.landing import change_landing_rules, feed_landing_rules, land_changes, rescued_counts
from ledgerline.operators.quality import rule_counts
from ledgerline.plans import accounts, branches, cards, customers, kyc, loans, logins, rates, transactions
from ledgerline.runtime import RunInfo
from ledgerline.sources.tables import read_table


def rescued_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Per typed feed and hinted column, the number of values that failed their type."""
    parts = [rescued_counts(read_table(spark, root, feed.table), feed) for feed in TYPED_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _named(rules: list[tuple[Column, str]]) -> list[tuple[str, Column]]:
    """Turn (failure condition, label) checks into (name, pass condition) rules."""
    return [(f"not ({label})", ~F.coalesce(cond, F.lit(False))) for cond, label in rules]


def dataset_rules(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, list[tuple[str, Column]]]]:
    """(dataset, rows the rules are evaluated on, rules) for every dataset with named rules."""
    run = RunInfo()
    out = []
    for name, feed in BRONZE_TABLES.items():
        if feed.required:
            out.append((name, read_table(spark, root, feed.table), feed_landing_rules(feed)))
    changes = read_table(spark, root, CHANGE_FEED)
    for cf in (CUSTOMER_CHANGES, ACCOUNT_CHANGES, CARD_CHANGES, LOAN_CHANGES):
        out.append((f"bronze_{cf.entity}_cdc", land_changes(changes, cf, run), change_landing_rules(cf)))
    out.append(("silver_transaction", transactions.clean(transactions.raw_transactions(spark, root)),
                transactions.rules()))
    out.append(("silver_login", logins.clean(logins.raw_logins(spark, root)),
                logins.required_rules() + logins.warning_rules()))
    out.append(("silver_customer", customers.clean(customers.raw_customers(spark, root)), _named(customers.profile_checks())))
    out.append(("silver_account", accounts.clean(accounts.raw_accounts(spark, root)), _named(accounts.balance_checks())))
    loan_rows = loans.clean(loans.raw_loans(spark, root))
    out.append(("silver_loan", loan_rows, _named(loans.validation_checks())))
    out.append(("loan_performance", loans.latest_valid(loan_rows), _named(loans.business_checks())))
    kyc_rows = kyc.clean(kyc.raw_kyc(spark, root))
    out.append(("silver_kyc", kyc_rows, [("customer_id_not_null", F.col("customer_id").isNotNull()),
                                         ("kyc_id_not_null", F.col("kyc_id").isNotNull()),
                                         ("kyc_status_known", F.col("kyc_status") != "UNKNOWN")]))
    out.append(("silver_card", cards.clean(cards.raw_cards(spark, root)), cards.id_rules()))
    out.append(("clean_card_cdc", cards.clean_changes(cards.card_events(changes)), cards.change_rules()))
    out.append(("silver_branch", branches.clean(branches.raw_branches(spark, root)),
                [("branch_id_not_null", F.col("branch_id").isNotNull()),
                 ("branch_code_not_null", F.col("branch_code").isNotNull())]))
    out.append(("silver_exchange_rate", rates.clean(rates.raw_rates(spark, root)), rates.rules()))
    return out


def expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per (dataset, rule): rows that pass and fail, tagged with the run."""
    run = RunInfo()
    parts = [rule_counts(rows, rules).select(F.lit(name).alias("dataset"), "*")
             for name, rows, rules in dataset_rules(spark, root)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "expectation", "passed_rows", "failed_rows",
                      F.lit(run.run_id).alias("pipeline_run_id"),
                      F.lit(run.clock).cast("timestamp").alias("run_timestamp"))
