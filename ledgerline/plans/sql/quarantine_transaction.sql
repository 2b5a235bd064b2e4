-- Every cleaned transaction failing a validity rule, with all reasons in rule order.
WITH c AS (
  SELECT trim(transaction_id, ' ' || chr(9)) AS transaction_id,
         trim(account_id, ' ' || chr(9)) AS account_id,
         trim(customer_id, ' ' || chr(9)) AS customer_id,
         try_strptime(trim(transaction_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS transaction_timestamp,
         upper(trim(transaction_type, ' ' || chr(9))) AS transaction_type,
         CASE WHEN regexp_full_match(trim(amount, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(amount, ' ' || chr(9)) AS DECIMAL(18,2)) END AS amount,
         currency, merchant_id,
         upper(trim(channel, ' ' || chr(9))) AS channel,
         branch_id,
         upper(trim(transaction_status, ' ' || chr(9))) AS transaction_status,
         CASE WHEN regexp_full_match(trim(balance_after_transaction, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(balance_after_transaction, ' ' || chr(9)) AS DECIMAL(18,2)) END AS balance_after_transaction,
         CASE WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('true','t','yes','y','1') THEN true
              WHEN lower(trim(fraud_flag, ' ' || chr(9))) IN ('false','f','no','n','0') THEN false END AS fraud_flag,
         file_name, landed_at
  FROM txn_feed
), r AS (
  SELECT *, concat_ws(', ',
      CASE WHEN transaction_id IS NULL THEN 'transaction_id is NULL' END,
      CASE WHEN account_id IS NULL THEN 'account_id is NULL' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id is NULL' END,
      CASE WHEN transaction_timestamp IS NULL THEN 'transaction_timestamp is NULL' END,
      CASE WHEN NOT coalesce(amount > 0, false) THEN 'amount must be positive' END,
      CASE WHEN NOT coalesce(transaction_type IN ('DEPOSIT','WITHDRAWAL','TRANSFER','UPI','ATM'), false) THEN 'invalid transaction_type' END,
      CASE WHEN NOT coalesce(transaction_status IN ('SUCCESS','FAILED'), false) THEN 'invalid transaction_status' END
  ) AS quarantine_reason
  FROM c
)
SELECT * FROM r WHERE quarantine_reason <> ''
