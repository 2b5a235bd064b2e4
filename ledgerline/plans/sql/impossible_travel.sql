-- Distance and speed between consecutive logins of a customer.
WITH s AS (
WITH c AS (
  SELECT trim(login_id, ' ' || chr(9)) AS login_id,
         trim(customer_id, ' ' || chr(9)) AS customer_id,
         try_strptime(trim(login_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS login_timestamp,
         upper(trim(device, ' ' || chr(9))) AS device,
         trim(ip_address, ' ' || chr(9)) AS ip_address,
         CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END AS longitude,
         upper(trim(city, ' ' || chr(9))) AS city,
         upper(trim(country, ' ' || chr(9))) AS country,
         upper(trim(login_status, ' ' || chr(9))) AS login_status,
         file_name, landed_at
  FROM login_feed
), v AS (
  SELECT *, (login_id IS NOT NULL AND customer_id IS NOT NULL AND login_timestamp IS NOT NULL) AS ok FROM c
), per AS (
  SELECT landed_at, max(login_timestamp) FILTER (WHERE ok) AS mx FROM v GROUP BY landed_at
), wm AS (
  SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS wm
  FROM per
)
SELECT login_id, customer_id, login_timestamp, device, ip_address, latitude, longitude, city, country, login_status,
       file_name, v.landed_at
FROM v JOIN wm USING (landed_at)
WHERE ok AND NOT coalesce(login_timestamp <= wm, false)
QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY v.landed_at, file_name, customer_id NULLS FIRST,
        login_timestamp NULLS FIRST, device NULLS FIRST, ip_address NULLS FIRST, latitude NULLS FIRST,
        longitude NULLS FIRST, city NULLS FIRST, country NULLS FIRST, login_status NULLS FIRST) = 1
), p AS (
  SELECT *,
    lag(login_timestamp) OVER w AS previous_login_timestamp,
    lag(latitude) OVER w AS plat,
    lag(longitude) OVER w AS plon
  FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY login_timestamp, login_id)
), d AS (
  SELECT *,
    (epoch(login_timestamp)::BIGINT - epoch(previous_login_timestamp)::BIGINT) / 3600.0 AS elapsed_hours,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND plat IS NOT NULL AND plon IS NOT NULL THEN
      6371.0 * 2 * asin(sqrt(least(
        pow(sin((radians(latitude) - radians(plat)) / 2), 2)
        + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2), 1.0)))
    END AS distance_from_previous_km
  FROM p
)
SELECT login_id, customer_id, login_timestamp, previous_login_timestamp, elapsed_hours, distance_from_previous_km,
       CASE WHEN elapsed_hours > 0 AND distance_from_previous_km IS NOT NULL THEN distance_from_previous_km / elapsed_hours END AS travel_speed_kmh,
       CASE WHEN elapsed_hours > 0 AND distance_from_previous_km / elapsed_hours > 900 THEN 1 ELSE 0 END AS impossible_travel_flag
FROM d
