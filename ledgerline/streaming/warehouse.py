"""One run over all feeds: land new files, rebuild every table from what has landed, and account for each row.

Landing appends one batch per run and feed and takes only files not landed before, so running again
without new files changes nothing.  All other tables follow from the landed ones.  Each is written
once and read by those after it, so no step repeats the work of another, and a run that stopped is
simply run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import (ACCOUNT_CHANGES, BRONZE_TABLES, CARD_CHANGES, CHANGE_FEED, CUSTOMER_CHANGES, LOAN_CHANGES, ChangeFeed,
                              Feed)
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.history import END, current_versions
from ledgerline.operators.landing import change_landing_rules, feed_landing_rules, land_changes, land_feed, unland
from ledgerline.operators.lateness import LATE_FLAG, flag_late
from ledgerline.operators.quality import all_pass, rule_counts
from ledgerline.plans import (accounts, atm, branches, cards, changes, customers, fraud, history, kyc, loans, logins, marts,
                              rates, relationships, transactions)
from ledgerline.runtime import RunInfo, checkpoint_root, prepare
from ledgerline.sources.tables import read_table
from ledgerline.streaming import tables

BRONZE_CHANGES = {"bronze_customer_cdc": CUSTOMER_CHANGES, "bronze_account_cdc": ACCOUNT_CHANGES, "bronze_card_cdc": CARD_CHANGES,
                  "bronze_loan_cdc": LOAN_CHANGES}


@dataclass
class Warehouse:
    """All tables of the bank under ``folder``, fed from the landing tables under ``landing``."""

    landing: str
    folder: str
    run_info: RunInfo = field(default_factory=RunInfo)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.parquet(self.path(name))
        return df.drop(tables.BATCH_COLUMN)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        df.hint("rebalance").write.mode("overwrite").parquet(self.path(name))
        return self.table(df.sparkSession, name)

    def run(self, spark: SparkSession) -> DataFrame:
        """Land new files, rebuild all tables and return the row account of each feed (also kept as ``row_accounts``)."""
        prepare(spark)
        for name, feed in BRONZE_TABLES.items():
            self._land(spark, name, feed)
        for name, feed in BRONZE_CHANGES.items():
            self._land(spark, name, feed)
        silver = self._masters(spark) | self._events(spark)
        self._histories(spark, silver)
        self._publish(spark, silver)
        return self._write("row_accounts", self._accounts(spark, silver))

    # ---- landing -------------------------------------------------------------------------------

    def _land(self, spark: SparkSession, name: str, feed: Feed | ChangeFeed) -> None:
        """Append the rows of files not landed before, with lineage, and count the landing rules they pass."""
        of_changes = isinstance(feed, ChangeFeed)
        raw = read_table(spark, self.landing, CHANGE_FEED if of_changes else feed.table)
        batches = tables.partitions(spark, self.path(name), tables.BATCH_COLUMN)
        if batches:
            raw = raw.join(spark.read.parquet(self.path(name)).select("file_name").distinct(), "file_name", "left_anti")
        landed = land_changes(raw, feed, self.run_info) if of_changes else land_feed(raw, feed, self.run_info)
        if batches and landed.isEmpty():
            return
        tables.write_batch(landed, self.path(name), len(batches))
        rules = change_landing_rules(feed) if of_changes else feed_landing_rules(feed)
        if rules:
            written = spark.read.parquet(f"{self.path(name)}/{tables.BATCH_COLUMN}={len(batches)}")
            counts = rule_counts(written, rules).withColumn("pipeline_run_id", F.lit(self.run_info.run_id))
            tables.write_batch(counts, self.path(f"{name}_expectations"), len(batches))

    def _raw(self, spark: SparkSession, name: str) -> DataFrame:
        return unland(self.table(spark, name), BRONZE_TABLES[name])

    def _changes(self, spark: SparkSession, name: str) -> DataFrame:
        return self.table(spark, name).withColumnRenamed("file_modification_time", "landed_at")

    # ---- silver --------------------------------------------------------------------------------

    def _masters(self, spark: SparkSession) -> dict[str, DataFrame]:
        clock = self.run_info.clock
        customer, loan = customers.clean(self._raw(spark, "bronze_customer")), loans.clean(self._raw(spark, "bronze_loan"))
        verified, branch = kyc.clean(self._raw(spark, "bronze_kyc")), branches.clean(self._raw(spark, "bronze_branch"))
        rate, event = rates.clean(self._raw(spark, "bronze_exchange_rate")), cards.clean_changes(self._changes(spark, "bronze_card_cdc"))
        silver = {
            "customer": self._write("silver_customer", customers.latest(customer)),
            "account": self._write("silver_account", accounts.latest(accounts.clean(self._raw(spark, "bronze_account")))),
            "card": self._write("silver_card", cards.latest(cards.clean(self._raw(spark, "bronze_card")))),
            "loan": self._write("silver_loan", loans.latest_valid(loan)),
            "kyc": self._write("silver_kyc", kyc.latest_valid(verified)),
            "branch": self._write("silver_branch", branches.latest_valid(branch, clock)),
            "exchange_rate": self._write("silver_exchange_rate", rates.latest_valid(rate)),
        }
        self._write("quarantine_customer", customers.quarantine_from(silver["customer"], customer))
        self._write("quarantine_account", accounts.quarantine_from(silver["account"]))
        self._write("quarantine_loan", loans.quarantined(loan))
        self._write("quarantine_kyc", kyc.quarantined(verified))
        self._write("quarantine_branch", branches.quarantined(branch, clock))
        self._write("quarantine_exchange_rate", rates.quarantined(rate, clock))
        self._write("clean_card_cdc", cards.valid_changes(event))
        self._write("quarantine_card_cdc", cards.quarantined_changes(event))
        return silver

    def _events(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Transactions and logins: the late rows are kept as tables of their own."""
        silver = {}
        for name, plan, valid, time in (
                ("transaction", transactions, transactions.is_valid(), "transaction_timestamp"),
                ("login", logins, all_pass(logins.required_rules()), "login_timestamp")):
            cleaned = plan.clean(self._raw(spark, f"bronze_{name}"))
            self._write(f"quarantine_{name}", plan.quarantine_from_clean(cleaned))
            flagged = self._write(f"dated_{name}", flag_late(cleaned.where(valid), time, "landed_at", plan.LATENESS_SECONDS))
            silver[name] = self._write(f"silver_{name}", plan.earliest_delivery(flagged.where(~F.col(LATE_FLAG)).drop(LATE_FLAG)))
        self._write("late_transactions", transactions.only_late(transactions.clean(self._raw(spark, "bronze_transaction"))))
        return silver

    # ---- histories and published tables --------------------------------------------------------

    def _histories(self, spark: SparkSession, silver: dict[str, DataFrame]) -> None:
        events = {name: self._changes(spark, f"bronze_{name}_cdc") for name in ("customer", "account", "card", "loan")}
        images = {"customer": history.customer_after_images(changes.customer_events(events["customer"]), silver["customer"]),
                  "account": history.account_after_images(changes.account_events(events["account"]), silver["account"]),
                  "card": history.card_after_images(changes.card_events(events["card"]), silver["card"]),
                  "loan": history.loan_after_images(changes.loan_events(events["loan"]), silver["loan"])}
        build = {"customer": history.customer_history, "account": history.account_history, "card": history.card_history,
                 "loan": history.loan_history}
        for name, image in images.items():
            self._write(f"scd2_{name}", build[name](self._write(f"after_image_{name}", image)))
        deliveries = keep_latest(customers.clean(self._raw(spark, "bronze_customer")).where(F.col("customer_id").isNotNull()),
                                 ["customer_id", "landed_at"], ["file_name"])
        self._write("scd2_full_history", history.customer_full_history(deliveries, changes.customer_events(events["customer"])))

    def _publish(self, spark: SparkSession, silver: dict[str, DataFrame]) -> None:
        current = self._write("scd2_current", current_versions(self.table(spark, "scd2_account")).drop(END))
        profiles = self._write("customer_360", marts.profile(self.table(spark, "scd2_customer")))
        self._write("account_portfolio_summary", marts.portfolio(current))
        self._write("account_balance_summary", marts.balances(current))
        self._write("card_summary", marts.card_metrics(current_versions(self.table(spark, "scd2_card"))))
        dim_customer = self._write("dim_customer", marts.customer_dimension(self.table(spark, "scd2_customer")))
        dim_account = self._write("dim_account", marts.account_dimension(current))
        self._write("fact_transaction", marts.transaction_fact(silver["transaction"], dim_account, dim_customer))

        loan = silver["loan"].drop("file_name", "landed_at")
        performance = self._write("loan_performance", loans.performance(loan))
        self._write("loan_summary", loans.by_branch(performance))
        self._write("account_statement", transactions.monthly_statements(silver["transaction"]))
        self._write("branch_scorecard", relationships.scorecard(*(silver[name] for name in (
            "branch", "customer", "account", "loan", "transaction"))))
        self._write("account_blocks", relationships.blocks(silver["login"], silver["account"], silver["transaction"]))
        self._write("loan_migration", loans.migration(self.table(spark, "scd2_loan")))
        status = self._write("kyc_customer_status", kyc.customer_status(silver["kyc"]))
        compliance = self._write("kyc_compliance_summary", kyc.compliance_summary(status))
        self._write("branch_performance", branches.performance(silver["branch"]))
        changed = self._write("exchange_rate_changes", rates.changes(silver["exchange_rate"]))
        self._write("exchange_rate_summary", rates.summary(changed))
        self._write("atm_summary", atm.daily(atm.clean(self._raw(spark, "bronze_atm"))))
        self._write("daily_transaction_summary", transactions.daily_summary(silver["transaction"]))

        compared = self._write("compared_logins", logins.compare_with_previous(silver["login"]))
        self._write("login_anomalies", compared.select(*logins.ANOMALY_COLUMNS))
        self._write("impossible_travel", compared.select(*logins.TRAVEL_COLUMNS))
        self._write("fraud_login_summary", logins.summarize(compared))
        large = self._write("alert_large_withdrawal", transactions.large_withdrawals(silver["transaction"]))
        bursts = self._write("alert_failed_logins", logins.failed_login_bursts(silver["login"]))
        velocity = self._write("alert_transaction_velocity", transactions.velocity(silver["transaction"], with_customer=True))
        self._write("fraud_alerts", fraud.alert_details(large, bursts, velocity, compared))
        self._write("fraud_summary", fraud.summarize(fraud.alert_days(large, bursts, velocity, compared)))
        self._write("transactions_in_inr", rates.in_rupees(silver["transaction"], silver["exchange_rate"]))
        self._write("blocked_card_withdrawals", atm.despite_block(atm.withdrawals(self._raw(spark, "bronze_atm")), self.table(spark, "scd2_card")))
        self._write("customer_risk", relationships.risk(silver["customer"], loans.metrics(loan),
                                                        fraud.alert_days(large, bursts, velocity, compared), status))
        self._write("relationship_value", relationships.value(dim_customer, current, current_versions(self.table(spark, "scd2_loan")),
                                                              silver["transaction"]))
        self._write("executive_summary", marts.overview(profiles, current, performance, silver["transaction"], compliance))

    # ---- row accounts --------------------------------------------------------------------------

    def _accounts(self, spark: SparkSession, silver: dict[str, DataFrame]) -> DataFrame:
        """Per feed: rows landed, rejected, late, repeated and kept; the last four add up to the first."""
        def rows(df: DataFrame, feed: str, kind: str, counted: Column | None = None) -> DataFrame:
            return df.agg((F.count("*") if counted is None else F.count_if(counted)).alias("rows")).select(
                F.lit(feed).alias("feed"), F.lit(kind).alias("kind"), "rows")

        parts = []
        for feed, kept in silver.items():
            parts += [rows(self.table(spark, f"bronze_{feed}"), feed, "landed"), rows(kept, feed, "silver")]
            if feed in ("transaction", "login"):
                parts.append(rows(self.table(spark, f"dated_{feed}"), feed, "late", F.col(LATE_FLAG)))
            if feed in ("customer", "account", "card"):
                plan = {"customer": customers, "account": accounts, "card": cards}[feed]
                valid = all_pass(cards.id_rules()) if feed == "card" else F.col(f"{feed}_id").isNotNull()
                parts.append(rows(plan.clean(self._raw(spark, f"bronze_{feed}")), feed, "rejected", ~valid))
            else:
                parts.append(rows(self.table(spark, f"quarantine_{feed}"), feed, "rejected"))
        counts = reduce(DataFrame.unionByName, parts).groupBy("feed").pivot("kind", ["landed", "rejected", "late", "silver"]).agg(
            F.sum("rows")).na.fill(0)
        repeated = F.col("landed") - F.col("rejected") - F.col("late") - F.col("silver")
        return counts.select("feed", F.col("landed").alias("landed_rows"), F.col("rejected").alias("rejected_rows"),
                             F.col("late").alias("late_rows"), repeated.alias("repeated_rows"), F.col("silver").alias("silver_rows"))


def landing_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build all tables from the landing tables under ``root`` in a new folder of the shared work folder."""
    return Warehouse(root, f"{checkpoint_root(prepare(spark))}/warehouse-{uuid.uuid4().hex}").run(spark)
