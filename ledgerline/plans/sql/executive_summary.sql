-- One-row bank overview.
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
cev AS (SELECT trim(event_id, ' ' || chr(9)) AS event_id, lower(trim(operation, ' ' || chr(9))) AS operation, trim(customer_id, ' ' || chr(9)) AS customer_id,
  lower(trim(attribute, ' ' || chr(9))) AS attribute, trim(new_value, ' ' || chr(9)) AS new_value, try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts, try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts,
  file_name, landed_at FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'customer'),
cue AS (SELECT * FROM (SELECT * FROM cev WHERE operation IN ('insert','update','delete') AND customer_id <> '' AND change_ts IS NOT NULL) QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, operation NULLS FIRST, customer_id NULLS FIRST, attribute NULLS FIRST, new_value NULLS FIRST, change_ts NULLS FIRST, event_ts NULLS FIRST) = 1),
cai AS (SELECT cue.customer_id, scu.branch_id, scu.first_name, scu.last_name, scu.gender, scu.dob, scu.mobile_number, scu.email, scu.pan_number, scu.aadhaar_number, scu.occupation, scu.annual_income, scu.city, scu.state, scu.customer_status, cue.operation AS _op, cue.change_ts AS _seq, cue.event_id AS _eid FROM cue LEFT JOIN scu ON cue.customer_id = scu.customer_id),
ccn AS (SELECT * FROM cai QUALIFY row_number() OVER (PARTITION BY customer_id, _seq ORDER BY _eid DESC NULLS LAST) = 1),
chs AS (SELECT customer_id, branch_id, first_name, last_name, gender, dob, mobile_number, email, pan_number, aadhaar_number, occupation, annual_income, city, state, customer_status, _seq AS __START_AT, lead(_seq) OVER (PARTITION BY customer_id ORDER BY _seq) AS __END_AT, _op FROM ccn),
cvh AS (SELECT * EXCLUDE (_op) FROM chs WHERE _op IN ('insert','update')),
acc AS (SELECT trim(account_id, ' ' || chr(9)) AS account_id, trim(account_number, ' ' || chr(9)) AS account_number, trim(customer_id, ' ' || chr(9)) AS customer_id,
  trim(branch_id, ' ' || chr(9)) AS branch_id, array_to_string(list_transform(string_split(trim(account_type, ' ' || chr(9)), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS account_type, CASE WHEN regexp_full_match(trim(balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(balance, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance,
  CASE WHEN regexp_full_match(trim(minimum_balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(minimum_balance, ' ' || chr(9)) AS DECIMAL(18,2)) END AS minimum_balance, CASE WHEN regexp_full_match(trim(interest_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(interest_rate, ' ' || chr(9)) AS DECIMAL(5,2)) END AS interest_rate, CAST(try_strptime(trim(opened_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS opened_date,
  upper(trim(account_status, ' ' || chr(9))) AS account_status, file_name, landed_at FROM account_master),
sa AS (SELECT * FROM (SELECT * FROM acc WHERE account_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY landed_at DESC, file_name DESC, account_number NULLS FIRST, customer_id NULLS FIRST, branch_id NULLS FIRST, account_type NULLS FIRST, balance NULLS FIRST, minimum_balance NULLS FIRST, interest_rate NULLS FIRST, opened_date NULLS FIRST, account_status NULLS FIRST) = 1),
aev AS (SELECT trim(event_id, ' ' || chr(9)) AS event_id, lower(trim(entity, ' ' || chr(9))) AS entity, lower(trim(operation, ' ' || chr(9))) AS operation,
  trim(account_id, ' ' || chr(9)) AS account_id, trim(batch_id, ' ' || chr(9)) AS batch_id, file_name, landed_at FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'account'),
aue AS (SELECT * FROM (SELECT * FROM aev WHERE operation IN ('insert','update','delete') AND account_id <> '' AND coalesce(regexp_full_match(batch_id, '[0-9]{10}'), false)) QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, entity NULLS FIRST, operation NULLS FIRST, account_id NULLS FIRST, batch_id NULLS FIRST) = 1),
aai AS (SELECT aue.account_id, sa.account_number, sa.customer_id, sa.branch_id, sa.account_type, sa.balance, sa.minimum_balance, sa.interest_rate, sa.opened_date, sa.account_status, aue.operation AS _operation, aue.batch_id AS _batch_id, aue.event_id AS _event_id, aue.entity AS _entity FROM aue LEFT JOIN sa ON aue.account_id = sa.account_id),
acn AS (SELECT * FROM aai QUALIFY row_number() OVER (PARTITION BY account_id, _batch_id ORDER BY _event_id DESC NULLS LAST) = 1),
ahs AS (SELECT account_id, account_number, customer_id, branch_id, account_type, balance, minimum_balance, interest_rate, opened_date, account_status, _batch_id AS __START_AT, lead(_batch_id) OVER (PARTITION BY account_id ORDER BY _batch_id) AS __END_AT, _operation FROM acn),
avh AS (SELECT * EXCLUDE (_operation) FROM ahs WHERE _operation IN ('insert','update')),
acur AS (SELECT * EXCLUDE (__END_AT) FROM avh WHERE __END_AT IS NULL),
lo AS (SELECT nullif(trim(loan_id, ' ' || chr(9)), '') AS loan_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, nullif(trim(branch_id, ' ' || chr(9)), '') AS branch_id,
  CASE WHEN upper(nullif(trim(loan_type, ' ' || chr(9)), '')) IS NULL THEN 'UNKNOWN' WHEN upper(nullif(trim(loan_type, ' ' || chr(9)), '')) = 'HOME' THEN 'HOME LOAN'
       WHEN upper(nullif(trim(loan_type, ' ' || chr(9)), '')) = 'PERSONAL' THEN 'PERSONAL LOAN' ELSE upper(nullif(trim(loan_type, ' ' || chr(9)), '')) END AS loan_type,
  coalesce(CASE WHEN regexp_full_match(trim(loan_amount, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(loan_amount, ' ' || chr(9)) AS DOUBLE) END, 0.0) AS loan_amount, coalesce(CASE WHEN regexp_full_match(trim(interest_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(interest_rate, ' ' || chr(9)) AS DOUBLE) END, 0.0) AS interest_rate, CASE WHEN regexp_full_match(trim(tenure_years, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(tenure_years, ' ' || chr(9)) AS INTEGER) END AS tenure_years,
  coalesce(CASE WHEN regexp_full_match(trim(monthly_emi, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(monthly_emi, ' ' || chr(9)) AS DOUBLE) END, 0.0) AS monthly_emi, coalesce(CASE WHEN regexp_full_match(trim(paid_emi, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(paid_emi, ' ' || chr(9)) AS INTEGER) END, 0) AS paid_emi, coalesce(CASE WHEN regexp_full_match(trim(remaining_emi, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(remaining_emi, ' ' || chr(9)) AS INTEGER) END, 0) AS remaining_emi,
  coalesce(CASE WHEN regexp_full_match(trim(outstanding_balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(outstanding_balance, ' ' || chr(9)) AS DOUBLE) END, 0.0) AS outstanding_balance, coalesce(CASE WHEN regexp_full_match(trim(loan_to_income_ratio, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(loan_to_income_ratio, ' ' || chr(9)) AS DOUBLE) END, 0.0) AS loan_to_income_ratio,
  CAST(try_strptime(trim(sanction_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS sanction_date,
  CASE WHEN (CASE WHEN upper(nullif(trim(status, ' ' || chr(9)), '')) = 'DEFAULT' THEN 'DEFAULTED' ELSE upper(nullif(trim(status, ' ' || chr(9)), '')) END) IN ('ACTIVE','CLOSED','DEFAULTED')
       THEN (CASE WHEN upper(nullif(trim(status, ' ' || chr(9)), '')) = 'DEFAULT' THEN 'DEFAULTED' ELSE upper(nullif(trim(status, ' ' || chr(9)), '')) END) ELSE 'UNKNOWN' END AS status,
  file_name, landed_at FROM loan_master),
lv AS (SELECT *, CASE WHEN loan_id IS NULL THEN 'loan_id is NULL' WHEN customer_id IS NULL THEN 'customer_id is NULL'
  WHEN branch_id IS NULL THEN 'branch_id is NULL' WHEN loan_amount < 0 THEN 'loan_amount is negative'
  WHEN interest_rate < 0 THEN 'interest_rate is negative' WHEN tenure_years <= 0 THEN 'tenure_years must be greater than zero' END AS _validation_error FROM lo),
sn AS (SELECT * FROM (SELECT * EXCLUDE (_validation_error) FROM lv WHERE _validation_error IS NULL) QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY landed_at DESC, file_name DESC, customer_id NULLS FIRST, branch_id NULLS FIRST, loan_type NULLS FIRST, loan_amount NULLS FIRST, interest_rate NULLS FIRST, tenure_years NULLS FIRST, monthly_emi NULLS FIRST, paid_emi NULLS FIRST, remaining_emi NULLS FIRST, outstanding_balance NULLS FIRST, loan_to_income_ratio NULLS FIRST, sanction_date NULLS FIRST, status NULLS FIRST) = 1),
lb AS (SELECT *, CASE WHEN loan_amount < 0 THEN 'Loan amount cannot be negative'
  WHEN outstanding_balance < 0 THEN 'Outstanding balance cannot be negative'
  WHEN outstanding_balance > loan_amount THEN 'Outstanding balance exceeds loan amount'
  WHEN interest_rate < 0 THEN 'Interest rate cannot be negative' WHEN tenure_years <= 0 THEN 'Tenure must be greater than zero'
  WHEN paid_emi < 0 THEN 'Paid EMI cannot be negative' WHEN remaining_emi < 0 THEN 'Remaining EMI cannot be negative' END AS _business_rule_error FROM sn),
kc AS (SELECT nullif(trim(kyc_id, ' ' || chr(9)), '') AS kyc_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, upper(nullif(trim(document_type, ' ' || chr(9)), '')) AS document_type,
  upper(nullif(trim(pan_number, ' ' || chr(9)), '')) AS pan_number, nullif(regexp_replace(aadhaar_number, '\s', '', 'g'), '') AS aadhaar_number,
  CAST(try_strptime(trim(verification_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS verification_date, nullif(trim(verified_by, ' ' || chr(9)), '') AS verified_by, upper(nullif(trim(status, ' ' || chr(9)), '')) AS status,
  CASE WHEN upper(nullif(trim(document_type, ' ' || chr(9)), '')) IS NULL OR upper(nullif(trim(status, ' ' || chr(9)), '')) IS NULL THEN NULL ELSE upper(nullif(trim(document_type, ' ' || chr(9)), '')) = 'PAN' AND upper(nullif(trim(status, ' ' || chr(9)), '')) = 'VERIFIED' END AS pan_verified,
  CASE WHEN upper(nullif(trim(document_type, ' ' || chr(9)), '')) IS NULL OR upper(nullif(trim(status, ' ' || chr(9)), '')) IS NULL THEN NULL ELSE upper(nullif(trim(document_type, ' ' || chr(9)), '')) = 'AADHAAR' AND upper(nullif(trim(status, ' ' || chr(9)), '')) = 'VERIFIED' END AS aadhaar_verified,
  CASE WHEN upper(nullif(trim(status, ' ' || chr(9)), '')) IN ('VERIFIED','PENDING','REJECTED') THEN upper(nullif(trim(status, ' ' || chr(9)), '')) ELSE 'UNKNOWN' END AS kyc_status,
  CAST(NULL AS DATE) AS expiry_date, file_name, landed_at FROM kyc_records),
sk AS (SELECT * FROM (SELECT * FROM kc WHERE (customer_id IS NOT NULL AND kyc_id IS NOT NULL AND kyc_status <> 'UNKNOWN')) QUALIFY row_number() OVER (PARTITION BY kyc_id ORDER BY landed_at DESC, file_name DESC, customer_id NULLS FIRST, document_type NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, verification_date NULLS FIRST, verified_by NULLS FIRST, status NULLS FIRST, pan_verified NULLS FIRST, aadhaar_verified NULLS FIRST, kyc_status NULLS FIRST, expiry_date NULLS FIRST) = 1),
ks AS (SELECT customer_id, max(CASE WHEN pan_verified THEN 1 ELSE 0 END)::INTEGER AS pan_verified_flag,
  max(CASE WHEN aadhaar_verified THEN 1 ELSE 0 END)::INTEGER AS aadhaar_verified_flag,
  max(CASE WHEN kyc_status = 'VERIFIED' THEN 1 ELSE 0 END)::INTEGER AS verified_flag,
  max(CASE WHEN kyc_status = 'PENDING' THEN 1 ELSE 0 END)::INTEGER AS pending_flag,
  max(CASE WHEN kyc_status = 'REJECTED' THEN 1 ELSE 0 END)::INTEGER AS rejected_flag FROM sk GROUP BY customer_id),
lpf AS (SELECT * FROM lb WHERE _business_rule_error IS NULL),
kyt AS (SELECT count(*) AS t, count(*) FILTER (WHERE pan_verified_flag = 1 AND aadhaar_verified_flag = 1 AND verified_flag = 1) AS f FROM ks)
SELECT (SELECT count(*) FROM cvh WHERE __END_AT IS NULL AND customer_status = 'ACTIVE')::BIGINT AS active_customers,
  (SELECT sum(balance) FROM acur)::DECIMAL(28,2) AS total_deposits,
  (SELECT sum(outstanding_balance) FROM lpf) AS loans_outstanding,
  (SELECT count(*) FROM st WHERE transaction_status = 'SUCCESS')::BIGINT AS transaction_count,
  (SELECT sum(amount) FROM st WHERE transaction_status = 'SUCCESS')::DECIMAL(28,2) AS transaction_volume,
  (SELECT CASE WHEN t > 0 THEN ((2 * f * 10000 + t) // (2 * t)) / 100.0 ELSE 0.0 END FROM kyt) AS kyc_compliance_rate
