-- Day-over-day change of each currency pair's rate.
WITH
fc AS (SELECT upper(nullif(trim(base_currency, ' ' || chr(9)), '')) AS base_currency, upper(nullif(trim(target_currency, ' ' || chr(9)), '')) AS target_currency,
  CASE WHEN regexp_full_match(trim(exchange_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(exchange_rate, ' ' || chr(9)) AS DOUBLE) IS NOT NULL
       THEN CAST(TRY_CAST(trim(exchange_rate, ' ' || chr(9)) AS DECIMAL(38,18)) AS DECIMAL(18,6)) END AS exchange_rate,
  CAST(try_strptime(trim(effective_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS effective_date, file_name, landed_at,
  (trim(exchange_rate, ' ' || chr(9)) <> '' AND NOT coalesce(regexp_full_match(trim(exchange_rate, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(exchange_rate, ' ' || chr(9)) AS DOUBLE) IS NOT NULL, false))
   OR (trim(effective_date, ' ' || chr(9)) <> '' AND CAST(try_strptime(trim(effective_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) IS NULL) AS _rescued FROM fx_rates),
sx AS (SELECT * FROM (SELECT * EXCLUDE (_rescued) FROM fc WHERE (base_currency IS NOT NULL AND target_currency IS NOT NULL AND coalesce(exchange_rate > 0, false) AND effective_date IS NOT NULL AND coalesce(base_currency <> target_currency, false) AND NOT coalesce(_rescued, false))) QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency, effective_date ORDER BY landed_at DESC, file_name DESC, exchange_rate NULLS FIRST) = 1),
xc AS (SELECT base_currency, target_currency, effective_date, exchange_rate,
  lag(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY effective_date) AS previous_exchange_rate FROM sx),
xd AS (SELECT *, coalesce(exchange_rate - previous_exchange_rate, 0)::DECIMAL(19,6) AS rate_change,
  CASE WHEN previous_exchange_rate IS NULL OR previous_exchange_rate = 0 THEN 0.0
       ELSE (exchange_rate - previous_exchange_rate)::DOUBLE / previous_exchange_rate::DOUBLE * 100 END AS rate_change_percentage FROM xc)
SELECT * FROM xd
