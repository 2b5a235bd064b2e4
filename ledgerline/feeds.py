"""The bank's landing feeds, described as data.

Each feed lists its business columns in file order and the type hints that
landing applies.  Every landed table also carries the two lineage columns of
the landing folder: ``file_name`` (the landing file) and ``landed_at`` (when
it arrived, UTC).
"""

from __future__ import annotations

from dataclasses import dataclass, field

LINEAGE = ["file_name", "landed_at"]


@dataclass(frozen=True)
class Feed:
    table: str                      # landing table name
    columns: list[str]              # business columns in file order
    hints: dict[str, str] = field(default_factory=dict)   # column -> type
    required: list[str] = field(default_factory=list)     # NOT NULL expectations at landing


TRANSACTIONS = Feed(
    "txn_feed",
    ["transaction_id", "account_id", "customer_id", "transaction_timestamp", "transaction_type", "amount",
     "currency", "merchant_id", "channel", "branch_id", "transaction_status", "balance_after_transaction",
     "fraud_flag"],
    {"transaction_timestamp": "timestamp", "amount": "decimal(18,2)",
     "balance_after_transaction": "decimal(18,2)", "fraud_flag": "boolean"},
    ["transaction_id", "account_id"],
)

LOGINS = Feed(
    "login_feed",
    ["login_id", "customer_id", "login_timestamp", "device", "ip_address", "latitude", "longitude", "city",
     "country", "login_status"],
    {"login_timestamp": "timestamp", "latitude": "double", "longitude": "double"},
)

ATM = Feed(
    "atm_feed",
    ["atm_transaction_id", "card_id", "account_id", "customer_id", "atm_id", "withdrawal_amount",
     "available_balance", "status", "fraud_flag", "transaction_timestamp"],
    {"withdrawal_amount": "double", "available_balance": "double", "fraud_flag": "boolean",
     "transaction_timestamp": "timestamp"},
)

CUSTOMERS = Feed(
    "customer_master",
    ["customer_id", "branch_id", "first_name", "last_name", "gender", "dob", "mobile_number", "email",
     "pan_number", "aadhaar_number", "occupation", "annual_income", "city", "state", "customer_status"],
    {"dob": "date", "annual_income": "double"},
    ["customer_id"],
)

ACCOUNTS = Feed(
    "account_master",
    ["account_id", "account_number", "customer_id", "branch_id", "account_type", "balance", "minimum_balance",
     "interest_rate", "opened_date", "account_status"],
    {"balance": "decimal(18,2)", "minimum_balance": "decimal(18,2)", "interest_rate": "decimal(5,2)",
     "opened_date": "date"},
    ["account_id", "account_number", "customer_id"],
)

CARDS = Feed(
    "card_master",
    ["card_id", "account_id", "customer_id", "card_number", "card_type", "network", "credit_limit",
     "daily_limit", "cvv", "issue_date", "expiry_date", "status"],
    {"credit_limit": "double", "daily_limit": "double", "issue_date": "date", "expiry_date": "date"},
    ["card_id"],
)

LOANS = Feed(
    "loan_master",
    ["loan_id", "customer_id", "branch_id", "loan_type", "loan_amount", "interest_rate", "tenure_years",
     "monthly_emi", "paid_emi", "remaining_emi", "outstanding_balance", "loan_to_income_ratio",
     "sanction_date", "status"],
    {"loan_amount": "double", "interest_rate": "double", "tenure_years": "int", "monthly_emi": "double",
     "paid_emi": "int", "remaining_emi": "int", "outstanding_balance": "double",
     "loan_to_income_ratio": "double", "sanction_date": "date"},
    ["loan_id"],
)

KYC = Feed(
    "kyc_records",
    ["kyc_id", "customer_id", "document_type", "pan_number", "aadhaar_number", "verification_date",
     "verified_by", "status"],
    {"verification_date": "date"},
    ["customer_id"],
)

BRANCHES = Feed(
    "bank_branches",
    ["branch_id", "branch_name", "branch_code", "ifsc_code", "bank_name", "city", "state", "zone", "country",
     "status"],
)

RATES = Feed(
    "fx_rates",
    ["base_currency", "target_currency", "exchange_rate", "effective_date"],
    {"exchange_rate": "double", "effective_date": "date"},
)

# Feeds whose landing applies type hints (the rescued-values report covers these).
TYPED_FEEDS = [TRANSACTIONS, LOGINS, ATM, CUSTOMERS, ACCOUNTS, CARDS, LOANS, KYC, RATES]
MASTER_FEEDS = [CUSTOMERS, ACCOUNTS, CARDS, LOANS, KYC, BRANCHES, RATES]
ALL_FEEDS = [TRANSACTIONS, LOGINS, ATM, CUSTOMERS, ACCOUNTS, CARDS, LOANS, KYC, BRANCHES, RATES]

# Landed table of each feed.
BRONZE_TABLES = {"bronze_customer": CUSTOMERS, "bronze_account": ACCOUNTS, "bronze_card": CARDS, "bronze_loan": LOANS,
                 "bronze_kyc": KYC, "bronze_branch": BRANCHES, "bronze_exchange_rate": RATES, "bronze_transaction": TRANSACTIONS,
                 "bronze_login": LOGINS, "bronze_atm": ATM}

CHANGE_FEED = "change_events"

VALID_OPERATIONS = ["insert", "update", "delete"]


@dataclass(frozen=True)
class ChangeFeed:
    """One entity's slice of the shared change feed, as landed."""

    entity: str
    columns: list[str]            # landed columns in order
    key: str
    trimmed: list[str]            # trimmed of spaces and tabs
    lowered: list[str]            # trimmed and lower-cased


CUSTOMER_CHANGES = ChangeFeed(
    "customer",
    ["event_id", "entity", "operation", "customer_id", "attribute", "old_value", "new_value", "batch_id",
     "source_system", "event_timestamp", "change_timestamp"],
    "customer_id",
    ["customer_id"],
    ["entity", "operation", "attribute"],
)

ACCOUNT_CHANGES = ChangeFeed(
    "account",
    ["event_id", "entity", "operation", "account_id", "batch_id"],
    "account_id",
    ["account_id", "batch_id"],
    ["entity", "operation"],
)

CARD_CHANGES = ChangeFeed(
    "card",
    ["entity", "operation", "card_id", "customer_id", "account_id", "old_status", "new_status", "card_type",
     "network", "event_id", "batch_id", "source_system", "event_timestamp", "change_timestamp"],
    "card_id",
    ["card_id", "customer_id", "account_id", "event_id", "batch_id", "source_system", "card_type", "network"],
    ["entity", "operation"],
)

LOAN_CHANGES = ChangeFeed(
    "loan",
    ["entity", "operation", "loan_id", "customer_id", "old_balance", "new_balance", "old_status", "new_status",
     "event_id", "batch_id", "source_system", "event_timestamp", "change_timestamp"],
    "loan_id",
    ["loan_id", "customer_id", "event_id", "batch_id", "source_system"],
    ["entity", "operation"],
)
