-- Pass and fail counts of each login rule over every cleaned row.
WITH
lc AS (
  SELECT trim(login_id, ' ' || chr(9)) AS login_id, trim(customer_id, ' ' || chr(9)) AS customer_id, try_strptime(trim(login_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS login_timestamp,
         upper(trim(device, ' ' || chr(9))) AS device, trim(ip_address, ' ' || chr(9)) AS ip_address, CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END AS longitude, upper(trim(city, ' ' || chr(9))) AS city, upper(trim(country, ' ' || chr(9))) AS country,
         upper(trim(login_status, ' ' || chr(9))) AS login_status, file_name, landed_at
  FROM login_feed)
SELECT 'login_id_not_null' AS expectation, count(*) FILTER (WHERE coalesce(login_id IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(login_id IS NOT NULL, false))::BIGINT AS failed_rows FROM lc
UNION ALL SELECT 'customer_id_not_null' AS expectation, count(*) FILTER (WHERE coalesce(customer_id IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false))::BIGINT AS failed_rows FROM lc
UNION ALL SELECT 'login_timestamp_not_null' AS expectation, count(*) FILTER (WHERE coalesce(login_timestamp IS NOT NULL, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(login_timestamp IS NOT NULL, false))::BIGINT AS failed_rows FROM lc
UNION ALL SELECT 'login_status_valid' AS expectation, count(*) FILTER (WHERE coalesce(login_status IS NULL OR login_status IN ('SUCCESS','FAILED'), false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(login_status IS NULL OR login_status IN ('SUCCESS','FAILED'), false))::BIGINT AS failed_rows FROM lc
UNION ALL SELECT 'latitude_valid' AS expectation, count(*) FILTER (WHERE coalesce(latitude IS NULL OR latitude BETWEEN -90 AND 90, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(latitude IS NULL OR latitude BETWEEN -90 AND 90, false))::BIGINT AS failed_rows FROM lc
UNION ALL SELECT 'longitude_valid' AS expectation, count(*) FILTER (WHERE coalesce(longitude IS NULL OR longitude BETWEEN -180 AND 180, false))::BIGINT AS passed_rows, count(*) FILTER (WHERE NOT coalesce(longitude IS NULL OR longitude BETWEEN -180 AND 180, false))::BIGINT AS failed_rows FROM lc
