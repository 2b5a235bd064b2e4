-- Records whose customer, account, branch or currency reference has no match.
WITH
tc AS (
  SELECT trim(transaction_id, ' ' || chr(9)) AS transaction_id, trim(account_id, ' ' || chr(9)) AS account_id, trim(customer_id, ' ' || chr(9)) AS customer_id,
         try_strptime(trim(transaction_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS transaction_timestamp, upper(trim(transaction_type, ' ' || chr(9))) AS transaction_type,
         CASE WHEN regexp_full_match(trim(amount, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ' || chr(9)) AS DECIMAL(18,2)) END AS amount, currency, merchant_id, upper(trim(channel, ' ' || chr(9))) AS channel, branch_id,
         upper(trim(transaction_status, ' ' || chr(9))) AS transaction_status,
         CASE WHEN regexp_full_match(trim(balance_after_transaction, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(balance_after_transaction, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance_after_transaction, CASE WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('false','f','no','n','0') THEN false END AS fraud_flag,
         file_name, landed_at
  FROM txn_feed),
tv AS (SELECT *, coalesce(transaction_id IS NOT NULL, false) AND coalesce(account_id IS NOT NULL, false) AND coalesce(customer_id IS NOT NULL, false) AND coalesce(transaction_timestamp IS NOT NULL, false) AND coalesce(amount > 0, false) AND coalesce(transaction_type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','UPI','ATM'), false) AND coalesce(transaction_status IN ('SUCCESS','FAILED'), false) AS _ok FROM tc),
tper AS (SELECT landed_at, max(transaction_timestamp) FILTER (WHERE _ok) AS mx FROM tv GROUP BY landed_at),
twm AS (SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm FROM tper),
tflag AS (SELECT tv.*, _ok AND coalesce(transaction_timestamp <= wm, false) AS _late FROM tv JOIN twm USING (landed_at)),
st AS (SELECT * FROM (SELECT * EXCLUDE (_ok, _late) FROM tflag WHERE _ok AND NOT _late) QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name, account_id NULLS FIRST, customer_id NULLS FIRST, transaction_timestamp NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, merchant_id NULLS FIRST, channel NULLS FIRST, branch_id NULLS FIRST, transaction_status NULLS FIRST, balance_after_transaction NULLS FIRST, fraud_flag NULLS FIRST) = 1),
cuc AS (SELECT trim(customer_id, ' ' || chr(9)) AS customer_id, trim(branch_id, ' ' || chr(9)) AS branch_id, trim(first_name, ' ' || chr(9)) AS first_name, trim(last_name, ' ' || chr(9)) AS last_name, upper(left(trim(gender, ' ' || chr(9)),1)) || lower(substr(trim(gender, ' ' || chr(9)),2)) AS gender, CAST(try_strptime(trim(dob, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS dob, trim(mobile_number, ' ' || chr(9)) AS mobile_number, lower(trim(email, ' ' || chr(9))) AS email, trim(pan_number, ' ' || chr(9)) AS pan_number, trim(aadhaar_number, ' ' || chr(9)) AS aadhaar_number, trim(occupation, ' ' || chr(9)) AS occupation, CASE WHEN regexp_full_match(trim(annual_income, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual_income, ' ' || chr(9)) AS DOUBLE) END AS annual_income, trim(city, ' ' || chr(9)) AS city, trim(state, ' ' || chr(9)) AS state, upper(trim(customer_status, ' ' || chr(9))) AS customer_status, file_name, landed_at FROM customer_master),
scu AS (SELECT * FROM (SELECT * FROM cuc WHERE customer_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC, branch_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, dob NULLS FIRST, mobile_number NULLS FIRST, email NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, occupation NULLS FIRST, annual_income NULLS FIRST, city NULLS FIRST, state NULLS FIRST, customer_status NULLS FIRST) = 1),
acc AS (SELECT trim(account_id, ' ' || chr(9)) AS account_id, trim(account_number, ' ' || chr(9)) AS account_number, trim(customer_id, ' ' || chr(9)) AS customer_id,
  trim(branch_id, ' ' || chr(9)) AS branch_id, array_to_string(list_transform(string_split(trim(account_type, ' ' || chr(9)), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS account_type, CASE WHEN regexp_full_match(trim(balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(balance, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance,
  CASE WHEN regexp_full_match(trim(minimum_balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(minimum_balance, ' ' || chr(9)) AS DECIMAL(18,2)) END AS minimum_balance, CASE WHEN regexp_full_match(trim(interest_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(interest_rate, ' ' || chr(9)) AS DECIMAL(5,2)) END AS interest_rate, CAST(try_strptime(trim(opened_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS opened_date,
  upper(trim(account_status, ' ' || chr(9))) AS account_status, file_name, landed_at FROM account_master),
sa AS (SELECT * FROM (SELECT * FROM acc WHERE account_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY landed_at DESC, file_name DESC, account_number NULLS FIRST, customer_id NULLS FIRST, branch_id NULLS FIRST, account_type NULLS FIRST, balance NULLS FIRST, minimum_balance NULLS FIRST, interest_rate NULLS FIRST, opened_date NULLS FIRST, account_status NULLS FIRST) = 1),
bc AS (SELECT nullif(trim(branch_id, ' ' || chr(9)), '') AS branch_id, nullif(trim(branch_name, ' ' || chr(9)), '') AS branch_name, upper(nullif(trim(branch_code, ' ' || chr(9)), '')) AS branch_code, upper(nullif(trim(ifsc_code, ' ' || chr(9)), '')) AS ifsc_code, array_to_string(list_transform(string_split(nullif(trim(bank_name, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS bank_name, array_to_string(list_transform(string_split(nullif(trim(city, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS city, array_to_string(list_transform(string_split(nullif(trim(state, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS state, upper(nullif(trim(zone, ' ' || chr(9)), '')) AS zone, array_to_string(list_transform(string_split(nullif(trim(country, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS country, upper(nullif(trim(status, ' ' || chr(9)), '')) AS status, file_name, landed_at FROM bank_branches),
sb AS (SELECT * FROM (SELECT * FROM bc WHERE branch_id IS NOT NULL AND branch_code IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY landed_at DESC, file_name DESC, branch_name NULLS FIRST, branch_code NULLS FIRST, ifsc_code NULLS FIRST, bank_name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zone NULLS FIRST, country NULLS FIRST, status NULLS FIRST) = 1),
fc AS (SELECT upper(nullif(trim(base_currency, ' ' || chr(9)), '')) AS base_currency, upper(nullif(trim(target_currency, ' ' || chr(9)), '')) AS target_currency,
  CASE WHEN regexp_full_match(trim(exchange_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(exchange_rate, ' ' || chr(9)) AS DOUBLE) IS NOT NULL
       THEN CAST(TRY_CAST(trim(exchange_rate, ' ' || chr(9)) AS DECIMAL(38,18)) AS DECIMAL(18,6)) END AS exchange_rate,
  CAST(try_strptime(trim(effective_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS effective_date, file_name, landed_at,
  (trim(exchange_rate, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(exchange_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(exchange_rate, ' ' || chr(9)) AS DOUBLE) IS NOT NULL, false))
   OR (trim(effective_date, ' ' || chr(9)) <> '' AND CAST(try_strptime(trim(effective_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) IS NULL) AS _rescued FROM fx_rates),
sx AS (SELECT * FROM (SELECT * EXCLUDE (_rescued) FROM fc WHERE (base_currency IS NOT NULL AND target_currency IS NOT NULL AND coalesce(exchange_rate > 0, false) AND effective_date IS NOT NULL AND coalesce(base_currency <> target_currency, false) AND NOT coalesce(_rescued, false))) QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency, effective_date ORDER BY landed_at DESC, file_name DESC, exchange_rate NULLS FIRST) = 1)
SELECT 'account_customer' AS check, account_id AS record_id, customer_id AS missing_value FROM sa
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM scu)
UNION ALL SELECT 'transaction_account', transaction_id, account_id FROM st
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM sa)
UNION ALL SELECT 'customer_branch', customer_id, branch_id FROM scu
  WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM sb)
UNION ALL SELECT 'transaction_currency', transaction_id, currency FROM st
  WHERE currency IS NOT NULL AND currency NOT IN (SELECT base_currency FROM sx UNION SELECT target_currency FROM sx)
