-- Cleaned transactions that are not late, without later copies of an id.
WITH
tc AS (
  SELECT trim(transaction_id, ' ' || chr(9)) AS transaction_id, trim(account_id, ' ' || chr(9)) AS account_id, trim(customer_id, ' ' || chr(9)) AS customer_id,
         try_strptime(trim(transaction_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS transaction_timestamp, upper(trim(transaction_type, ' ' || chr(9))) AS transaction_type,
         CASE WHEN regexp_full_match(trim(amount, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount, ' ' || chr(9)) AS DECIMAL(18,2)) END AS amount, currency, merchant_id, upper(trim(channel, ' ' || chr(9))) AS channel, branch_id,
         upper(trim(transaction_status, ' ' || chr(9))) AS transaction_status,
         CASE WHEN regexp_full_match(trim(balance_after_transaction, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(balance_after_transaction, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance_after_transaction, CASE WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('false','f','no','n','0') THEN false END AS fraud_flag,
         file_name, landed_at
  FROM txn_feed),
tv AS (SELECT *, transaction_timestamp IS NOT NULL AS _ok FROM tc),
tper AS (SELECT landed_at, max(transaction_timestamp) FILTER (WHERE _ok) AS mx FROM tv GROUP BY landed_at),
twm AS (SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm FROM tper),
tflag AS (SELECT tv.*, _ok AND coalesce(transaction_timestamp <= wm, false) AS _late FROM tv JOIN twm USING (landed_at)),
sd AS (SELECT * FROM (SELECT * EXCLUDE (_ok, _late) FROM tflag WHERE NOT _late) QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name, account_id NULLS FIRST, customer_id NULLS FIRST, transaction_timestamp NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, merchant_id NULLS FIRST, channel NULLS FIRST, branch_id NULLS FIRST, transaction_status NULLS FIRST, balance_after_transaction NULLS FIRST, fraud_flag NULLS FIRST) = 1)
SELECT transaction_id, account_id, customer_id, transaction_timestamp, transaction_type, amount, currency, merchant_id, channel, branch_id, transaction_status, balance_after_transaction, fraud_flag, file_name, landed_at FROM sd
