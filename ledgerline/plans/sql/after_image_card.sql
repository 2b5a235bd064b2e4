-- Card record after each usable card change event.
WITH
cc AS (SELECT CASE WHEN trim(card_id, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(card_id, ' ' || chr(9)) END AS card_id, CASE WHEN trim(account_id, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(account_id, ' ' || chr(9)) END AS account_id, CASE WHEN trim(customer_id, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(customer_id, ' ' || chr(9)) END AS customer_id,
  CASE WHEN trim(card_number, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(card_number, ' ' || chr(9)) END AS card_number, upper(CASE WHEN trim(card_type, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(card_type, ' ' || chr(9)) END) AS card_type, upper(CASE WHEN trim(network, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(network, ' ' || chr(9)) END) AS network,
  CASE WHEN regexp_full_match(trim(credit_limit, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(credit_limit, ' ' || chr(9)) AS DOUBLE) END AS credit_limit, CASE WHEN regexp_full_match(trim(daily_limit, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(daily_limit, ' ' || chr(9)) AS DOUBLE) END AS daily_limit, CASE WHEN trim(cvv, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(cvv, ' ' || chr(9)) END AS cvv, CAST(try_strptime(trim(issue_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS issue_date,
  CAST(try_strptime(trim(expiry_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS expiry_date, upper(CASE WHEN trim(status, ' ' || chr(9)) IN ('', 'NULL', 'null', 'N/A', 'NA') THEN NULL ELSE trim(status, ' ' || chr(9)) END) AS status, file_name, landed_at FROM card_master),
sc AS (SELECT * FROM (SELECT * FROM cc WHERE card_id IS NOT NULL AND account_id IS NOT NULL AND customer_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY landed_at DESC, file_name DESC, account_id NULLS FIRST, customer_id NULLS FIRST, card_number NULLS FIRST, card_type NULLS FIRST, network NULLS FIRST, credit_limit NULLS FIRST, daily_limit NULLS FIRST, cvv NULLS FIRST, issue_date NULLS FIRST, expiry_date NULLS FIRST, status NULLS FIRST) = 1),
kev AS (SELECT nullif(trim(event_id, ' ' || chr(9)), '') AS event_id, lower(nullif(trim(operation, ' ' || chr(9)), '')) AS operation, nullif(trim(card_id, ' ' || chr(9)), '') AS card_id,
  nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, nullif(trim(account_id, ' ' || chr(9)), '') AS account_id, upper(nullif(trim(card_type, ' ' || chr(9)), '')) AS card_type, upper(nullif(trim(network, ' ' || chr(9)), '')) AS network,
  upper(nullif(trim(new_status, ' ' || chr(9)), '')) AS new_status, try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts, try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts, file_name, landed_at
  FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'card'),
kue AS (SELECT * FROM (SELECT * FROM kev WHERE operation IN ('insert','update','delete') AND card_id IS NOT NULL AND change_ts IS NOT NULL) QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, operation NULLS FIRST, card_id NULLS FIRST, customer_id NULLS FIRST, account_id NULLS FIRST, card_type NULLS FIRST, network NULLS FIRST, new_status NULLS FIRST, change_ts NULLS FIRST, event_ts NULLS FIRST) = 1),
kai AS (SELECT kue.card_id, coalesce(kue.account_id, sc.account_id) AS account_id, coalesce(kue.customer_id, sc.customer_id) AS customer_id, sc.card_number, coalesce(kue.card_type, sc.card_type) AS card_type, coalesce(kue.network, sc.network) AS network, sc.credit_limit, sc.daily_limit, sc.cvv, sc.issue_date, sc.expiry_date, coalesce(kue.new_status, sc.status) AS status, kue.operation AS _operation, kue.change_ts AS _sequence_timestamp, kue.event_ts AS _event_timestamp, kue.event_id AS _event_id FROM kue LEFT JOIN sc ON kue.card_id = sc.card_id)
SELECT * FROM kai
