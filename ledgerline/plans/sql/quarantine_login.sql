-- Cleaned logins missing an id, a customer or a parseable time.
WITH
lc AS (
  SELECT trim(login_id, ' ' || chr(9)) AS login_id, trim(customer_id, ' ' || chr(9)) AS customer_id, try_strptime(trim(login_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS login_timestamp,
         upper(trim(device, ' ' || chr(9))) AS device, trim(ip_address, ' ' || chr(9)) AS ip_address, CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END AS longitude, upper(trim(city, ' ' || chr(9))) AS city, upper(trim(country, ' ' || chr(9))) AS country,
         upper(trim(login_status, ' ' || chr(9))) AS login_status, file_name, landed_at
  FROM login_feed)
SELECT login_id, customer_id, login_timestamp, device, ip_address, latitude, longitude, city, country, login_status, file_name, landed_at, concat_ws(', ', CASE WHEN login_id IS NULL THEN 'login_id is NULL' END,
       CASE WHEN customer_id IS NULL THEN 'customer_id is NULL' END,
       CASE WHEN login_timestamp IS NULL THEN 'login_timestamp is NULL' END) AS quarantine_reason
FROM lc WHERE NOT (login_id IS NOT NULL AND customer_id IS NOT NULL AND login_timestamp IS NOT NULL)
