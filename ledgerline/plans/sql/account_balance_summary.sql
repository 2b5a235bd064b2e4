-- Current accounts by type: balance statistics, required minimum and mean rate.
WITH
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
acur AS (SELECT * EXCLUDE (__END_AT) FROM avh WHERE __END_AT IS NULL)
SELECT account_type, count(*)::BIGINT AS account_count, sum(balance)::DECIMAL(28,2) AS total_balance,
  (CASE WHEN count(balance) = 0 THEN NULL ELSE (sign(sum(balance * 100)::HUGEINT) * ((2 * abs(sum(balance * 100)::HUGEINT) * 10000 + count(balance)) // (2 * count(balance))))::DECIMAL(38,0) * 0.000001 END)::DECIMAL(22,6) AS average_balance, min(balance) AS minimum_balance, max(balance) AS maximum_balance,
  sum(minimum_balance)::DECIMAL(28,2) AS total_required_minimum_balance, (CASE WHEN count(interest_rate) = 0 THEN NULL ELSE (sign(sum(interest_rate * 100)::HUGEINT) * ((2 * abs(sum(interest_rate * 100)::HUGEINT) * 10000 + count(interest_rate)) // (2 * count(interest_rate))))::DECIMAL(38,0) * 0.000001 END)::DECIMAL(9,6) AS average_interest_rate
FROM acur GROUP BY ALL
