-- Loan record after each usable loan change event.
WITH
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
nev AS (SELECT nullif(trim(event_id, ' ' || chr(9)), '') AS event_id, lower(nullif(trim(entity, ' ' || chr(9)), '')) AS entity, lower(nullif(trim(operation, ' ' || chr(9)), '')) AS operation,
  nullif(trim(loan_id, ' ' || chr(9)), '') AS loan_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, CASE WHEN regexp_full_match(trim(new_balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(new_balance, ' ' || chr(9)) AS DOUBLE) END AS new_balance, upper(nullif(trim(new_status, ' ' || chr(9)), '')) AS new_status,
  nullif(trim(batch_id, ' ' || chr(9)), '') AS batch_id, nullif(trim(source_system, ' ' || chr(9)), '') AS source_system, try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts, try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts,
  file_name, landed_at FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'loan'),
nue AS (SELECT * FROM (SELECT * FROM nev WHERE operation IN ('insert','update','delete') AND loan_id IS NOT NULL AND change_ts IS NOT NULL) QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, entity NULLS FIRST, operation NULLS FIRST, loan_id NULLS FIRST, customer_id NULLS FIRST, new_balance NULLS FIRST, new_status NULLS FIRST, batch_id NULLS FIRST, source_system NULLS FIRST, event_ts NULLS FIRST, change_ts NULLS FIRST) = 1),
nai AS (SELECT nue.loan_id, coalesce(nue.customer_id, sn.customer_id) AS customer_id, sn.branch_id, sn.loan_type, sn.loan_amount, sn.interest_rate, sn.tenure_years, sn.monthly_emi, sn.paid_emi, sn.remaining_emi, coalesce(nue.new_balance, sn.outstanding_balance) AS outstanding_balance, sn.loan_to_income_ratio, sn.sanction_date, coalesce(nue.new_status, sn.status) AS status, nue.entity, nue.operation, nue.event_id, nue.batch_id, nue.source_system, nue.event_ts, nue.change_ts FROM nue LEFT JOIN sn ON nue.loan_id = sn.loan_id)
SELECT * FROM nai
