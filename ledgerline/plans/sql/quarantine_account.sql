-- Accounts with a negative or missing balance or an unknown status.
WITH
acc AS (SELECT trim(account_id, ' ' || chr(9)) AS account_id, trim(account_number, ' ' || chr(9)) AS account_number, trim(customer_id, ' ' || chr(9)) AS customer_id,
  trim(branch_id, ' ' || chr(9)) AS branch_id, array_to_string(list_transform(string_split(trim(account_type, ' ' || chr(9)), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS account_type, CASE WHEN regexp_full_match(trim(balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(balance, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance,
  CASE WHEN regexp_full_match(trim(minimum_balance, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(minimum_balance, ' ' || chr(9)) AS DECIMAL(18,2)) END AS minimum_balance, CASE WHEN regexp_full_match(trim(interest_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(interest_rate, ' ' || chr(9)) AS DECIMAL(5,2)) END AS interest_rate, CAST(try_strptime(trim(opened_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS opened_date,
  upper(trim(account_status, ' ' || chr(9))) AS account_status, file_name, landed_at FROM account_master),
sa AS (SELECT * FROM (SELECT * FROM acc WHERE account_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY landed_at DESC, file_name DESC, account_number NULLS FIRST, customer_id NULLS FIRST, branch_id NULLS FIRST, account_type NULLS FIRST, balance NULLS FIRST, minimum_balance NULLS FIRST, interest_rate NULLS FIRST, opened_date NULLS FIRST, account_status NULLS FIRST) = 1)
SELECT account_id, balance, account_status, file_name, landed_at, quarantine_reason FROM (
  SELECT *, concat_ws(', ', CASE WHEN balance < 0 THEN 'negative balance' END, CASE WHEN balance IS NULL THEN 'missing balance' END,
     CASE WHEN NOT coalesce(account_status IN ('ACTIVE','DORMANT','CLOSED'), false) THEN 'invalid account_status' END) AS quarantine_reason
  FROM sa) WHERE quarantine_reason <> ''
