-- Cleaned logins that are not late, without later copies of an id.
WITH
lc AS (
  SELECT trim(login_id, ' ' || chr(9)) AS login_id, trim(customer_id, ' ' || chr(9)) AS customer_id, try_strptime(trim(login_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS login_timestamp,
         upper(trim(device, ' ' || chr(9))) AS device, trim(ip_address, ' ' || chr(9)) AS ip_address, CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END AS longitude, upper(trim(city, ' ' || chr(9))) AS city, upper(trim(country, ' ' || chr(9))) AS country,
         upper(trim(login_status, ' ' || chr(9))) AS login_status, file_name, landed_at
  FROM login_feed),
lv AS (SELECT *, login_timestamp IS NOT NULL AS _ok FROM lc),
lper AS (SELECT landed_at, max(login_timestamp) FILTER (WHERE _ok) AS mx FROM lv GROUP BY landed_at),
lwm AS (SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS wm FROM lper),
lflag AS (SELECT lv.*, _ok AND coalesce(login_timestamp <= wm, false) AS _late FROM lv JOIN lwm USING (landed_at)),
sd AS (SELECT * FROM (SELECT * EXCLUDE (_ok, _late) FROM lflag WHERE NOT _late) QUALIFY login_id IS NULL OR row_number() OVER (PARTITION BY login_id ORDER BY landed_at, file_name, customer_id NULLS FIRST, login_timestamp NULLS FIRST, device NULLS FIRST, ip_address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, city NULLS FIRST, country NULLS FIRST, login_status NULLS FIRST) = 1)
SELECT login_id, customer_id, login_timestamp, device, ip_address, latitude, longitude, city, country, login_status, file_name, landed_at FROM sd
