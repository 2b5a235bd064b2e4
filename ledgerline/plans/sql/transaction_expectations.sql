-- Pass and fail counts of each transaction rule over every cleaned row.
WITH
tc AS (
  SELECT trim(transaction_id, ' ' || chr(9)) AS transaction_id, trim(account_id, ' ' || chr(9)) AS account_id, trim(customer_id, ' ' || chr(9)) AS customer_id,
         try_strptime(trim(transaction_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS transaction_timestamp, upper(trim(transaction_type, ' ' || chr(9))) AS transaction_type,
         CASE WHEN regexp_full_match(trim(amount, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ' || chr(9)) AS DECIMAL(18,2)) END AS amount, currency, merchant_id, upper(trim(channel, ' ' || chr(9))) AS channel, branch_id,
         upper(trim(transaction_status, ' ' || chr(9))) AS transaction_status,
         CASE WHEN regexp_full_match(trim(balance_after_transaction, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(balance_after_transaction, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance_after_transaction, CASE WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('false','f','no','n','0') THEN false END AS fraud_flag,
         file_name, landed_at
  FROM txn_feed)
SELECT 'transaction_id_not_null' AS expectation, count(*) FILTER (WHERE coalesce(transaction_id IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(transaction_id IS NOT NULL, false))::BIGINT AS failed_rows FROM tc
UNION ALL SELECT 'account_id_not_null' AS expectation, count(*) FILTER (WHERE coalesce(account_id IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(account_id IS NOT NULL, false))::BIGINT AS failed_rows FROM tc
UNION ALL SELECT 'customer_id_not_null' AS expectation, count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false))::BIGINT AS failed_rows FROM tc
UNION ALL SELECT 'transaction_timestamp_not_null' AS expectation, count(*) FILTER (WHERE coalesce(transaction_timestamp IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(transaction_timestamp IS NOT NULL, false))::BIGINT AS failed_rows FROM tc
UNION ALL SELECT 'amount_positive' AS expectation, count(*) FILTER (WHERE coalesce(amount > 0, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(amount > 0, false))::BIGINT AS failed_rows FROM tc
UNION ALL SELECT 'transaction_type_valid' AS expectation, count(*) FILTER (WHERE coalesce(transaction_type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','UPI','ATM'), false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(transaction_type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','UPI','ATM'), false))::BIGINT AS failed_rows FROM tc
UNION ALL SELECT 'status_valid' AS expectation, count(*) FILTER (WHERE coalesce(transaction_status IN ('SUCCESS','FAILED'), false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(transaction_status IN ('SUCCESS','FAILED'), false))::BIGINT AS failed_rows FROM tc
