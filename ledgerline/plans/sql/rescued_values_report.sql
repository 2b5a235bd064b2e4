-- Per typed feed and hinted column: non-blank values that fail their type.
WITH
num AS (SELECT '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS p)
SELECT feed, column_name, rescued_rows::BIGINT AS rescued_rows FROM (
  SELECT 'txn_feed' AS feed, 'transaction_timestamp' AS column_name,
         count(*) FILTER (WHERE trim(transaction_timestamp, ' ' || chr(9)) <> '' AND try_strptime(trim(transaction_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NULL) AS rescued_rows FROM txn_feed
  UNION ALL SELECT 'txn_feed', 'amount', count(*) FILTER (WHERE trim(amount, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(amount, ' ' || chr(9)), (SELECT p FROM num)) AND TRY_CAST(trim(amount, ' ' || chr(9)) AS DECIMAL(18,2)) IS NOT NULL, false)) FROM txn_feed
  UNION ALL SELECT 'txn_feed', 'balance_after_transaction', count(*) FILTER (WHERE trim(balance_after_transaction, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(balance_after_transaction, ' ' || chr(9)), (SELECT p FROM num)) AND TRY_CAST(trim(balance_after_transaction, ' ' || chr(9)) AS DECIMAL(18,2)) IS NOT NULL, false)) FROM txn_feed
  UNION ALL SELECT 'txn_feed', 'fraud_flag', count(*) FILTER (WHERE trim(fraud_flag, ' ' || chr(9)) <> '' AND lower(trim(fraud_flag, ' ' || chr(9))) NOT IN ('true','t','yes','y','1','false','f','no','n','0')) FROM txn_feed
  UNION ALL SELECT 'login_feed', 'login_timestamp', count(*) FILTER (WHERE trim(login_timestamp, ' ' || chr(9)) <> '' AND try_strptime(trim(login_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NULL) FROM login_feed
  UNION ALL SELECT 'login_feed', 'latitude', count(*) FILTER (WHERE trim(latitude, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(latitude, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM login_feed
  UNION ALL SELECT 'login_feed', 'longitude', count(*) FILTER (WHERE trim(longitude, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(longitude, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM login_feed
  UNION ALL SELECT 'atm_feed', 'withdrawal_amount', count(*) FILTER (WHERE trim(withdrawal_amount, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(withdrawal_amount, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM atm_feed
  UNION ALL SELECT 'atm_feed', 'available_balance', count(*) FILTER (WHERE trim(available_balance, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(available_balance, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM atm_feed
  UNION ALL SELECT 'atm_feed', 'fraud_flag', count(*) FILTER (WHERE trim(fraud_flag, ' ' || chr(9)) <> '' AND lower(trim(fraud_flag, ' ' || chr(9))) NOT IN ('true','t','yes','y','1','false','f','no','n','0')) FROM atm_feed
  UNION ALL SELECT 'atm_feed', 'transaction_timestamp', count(*) FILTER (WHERE trim(transaction_timestamp, ' ' || chr(9)) <> '' AND try_strptime(trim(transaction_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NULL) FROM atm_feed
  UNION ALL SELECT 'customer_master', 'dob', count(*) FILTER (WHERE trim(dob, ' ' || chr(9)) <> '' AND try_strptime(trim(dob, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM customer_master
  UNION ALL SELECT 'customer_master', 'annual_income', count(*) FILTER (WHERE trim(annual_income, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(annual_income, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM customer_master
  UNION ALL SELECT 'account_master', 'balance', count(*) FILTER (WHERE trim(balance, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(balance, ' ' || chr(9)), (SELECT p FROM num)) AND TRY_CAST(trim(balance, ' ' || chr(9)) AS DECIMAL(18,2)) IS NOT NULL, false)) FROM account_master
  UNION ALL SELECT 'account_master', 'minimum_balance', count(*) FILTER (WHERE trim(minimum_balance, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(minimum_balance, ' ' || chr(9)), (SELECT p FROM num)) AND TRY_CAST(trim(minimum_balance, ' ' || chr(9)) AS DECIMAL(18,2)) IS NOT NULL, false)) FROM account_master
  UNION ALL SELECT 'account_master', 'interest_rate', count(*) FILTER (WHERE trim(interest_rate, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(interest_rate, ' ' || chr(9)), (SELECT p FROM num)) AND TRY_CAST(trim(interest_rate, ' ' || chr(9)) AS DECIMAL(5,2)) IS NOT NULL, false)) FROM account_master
  UNION ALL SELECT 'account_master', 'opened_date', count(*) FILTER (WHERE trim(opened_date, ' ' || chr(9)) <> '' AND try_strptime(trim(opened_date, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM account_master
  UNION ALL SELECT 'card_master', 'credit_limit', count(*) FILTER (WHERE trim(credit_limit, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(credit_limit, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM card_master
  UNION ALL SELECT 'card_master', 'daily_limit', count(*) FILTER (WHERE trim(daily_limit, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(daily_limit, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM card_master
  UNION ALL SELECT 'card_master', 'issue_date', count(*) FILTER (WHERE trim(issue_date, ' ' || chr(9)) <> '' AND try_strptime(trim(issue_date, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM card_master
  UNION ALL SELECT 'card_master', 'expiry_date', count(*) FILTER (WHERE trim(expiry_date, ' ' || chr(9)) <> '' AND try_strptime(trim(expiry_date, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM card_master
  UNION ALL SELECT 'loan_master', 'loan_amount', count(*) FILTER (WHERE trim(loan_amount, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(loan_amount, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'interest_rate', count(*) FILTER (WHERE trim(interest_rate, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(interest_rate, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'tenure_years', count(*) FILTER (WHERE trim(tenure_years, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(tenure_years, ' ' || chr(9)), '[+-]?[0-9]+') AND TRY_CAST(trim(tenure_years, ' ' || chr(9)) AS INTEGER) IS NOT NULL, false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'monthly_emi', count(*) FILTER (WHERE trim(monthly_emi, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(monthly_emi, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'paid_emi', count(*) FILTER (WHERE trim(paid_emi, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(paid_emi, ' ' || chr(9)), '[+-]?[0-9]+') AND TRY_CAST(trim(paid_emi, ' ' || chr(9)) AS INTEGER) IS NOT NULL, false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'remaining_emi', count(*) FILTER (WHERE trim(remaining_emi, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(remaining_emi, ' ' || chr(9)), '[+-]?[0-9]+') AND TRY_CAST(trim(remaining_emi, ' ' || chr(9)) AS INTEGER) IS NOT NULL, false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'outstanding_balance', count(*) FILTER (WHERE trim(outstanding_balance, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(outstanding_balance, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'loan_to_income_ratio', count(*) FILTER (WHERE trim(loan_to_income_ratio, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(loan_to_income_ratio, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM loan_master
  UNION ALL SELECT 'loan_master', 'sanction_date', count(*) FILTER (WHERE trim(sanction_date, ' ' || chr(9)) <> '' AND try_strptime(trim(sanction_date, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM loan_master
  UNION ALL SELECT 'kyc_records', 'verification_date', count(*) FILTER (WHERE trim(verification_date, ' ' || chr(9)) <> '' AND try_strptime(trim(verification_date, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM kyc_records
  UNION ALL SELECT 'fx_rates', 'exchange_rate', count(*) FILTER (WHERE trim(exchange_rate, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(exchange_rate, ' ' || chr(9)), (SELECT p FROM num)), false)) FROM fx_rates
  UNION ALL SELECT 'fx_rates', 'effective_date', count(*) FILTER (WHERE trim(effective_date, ' ' || chr(9)) <> '' AND try_strptime(trim(effective_date, ' ' || chr(9)), '%Y-%m-%d') IS NULL) FROM fx_rates
)
