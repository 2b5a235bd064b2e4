-- Branches by state, zone and status: distinct counts and active shares.
WITH
bc AS (SELECT nullif(trim(branch_id, ' ' || chr(9)), '') AS branch_id, nullif(trim(branch_name, ' ' || chr(9)), '') AS branch_name, upper(nullif(trim(branch_code, ' ' || chr(9)), '')) AS branch_code, upper(nullif(trim(ifsc_code, ' ' || chr(9)), '')) AS ifsc_code, array_to_string(list_transform(string_split(nullif(trim(bank_name, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS bank_name, array_to_string(list_transform(string_split(nullif(trim(city, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS city, array_to_string(list_transform(string_split(nullif(trim(state, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS state, upper(nullif(trim(zone, ' ' || chr(9)), '')) AS zone, array_to_string(list_transform(string_split(nullif(trim(country, ' ' || chr(9)), ''), ' '), lambda w: upper(left(w,1)) || lower(substr(w,2))), ' ') AS country, upper(nullif(trim(status, ' ' || chr(9)), '')) AS status, file_name, landed_at FROM bank_branches),
sb AS (SELECT * FROM (SELECT * FROM bc WHERE branch_id IS NOT NULL AND branch_code IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY landed_at DESC, file_name DESC, branch_name NULLS FIRST, branch_code NULLS FIRST, ifsc_code NULLS FIRST, bank_name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zone NULLS FIRST, country NULLS FIRST, status NULLS FIRST) = 1),
bp AS (
  SELECT state AS branch_state, zone AS branch_zone, status AS branch_status, count(DISTINCT branch_id)::BIGINT AS total_branches,
    count(DISTINCT city)::BIGINT AS total_cities, count(DISTINCT branch_code)::BIGINT AS unique_branch_codes,
    count(DISTINCT ifsc_code)::BIGINT AS unique_ifsc_codes,
    count(DISTINCT branch_id) FILTER (WHERE status = 'ACTIVE')::BIGINT AS active_branches,
    count(DISTINCT branch_id) FILTER (WHERE status = 'INACTIVE')::BIGINT AS inactive_branches
  FROM sb GROUP BY ALL)
SELECT *, active_branches AS operational_branches,
  CASE WHEN total_branches > 0 THEN active_branches / total_branches * 100 ELSE 0.0 END AS active_branch_percentage,
  CASE WHEN total_branches > 0 THEN inactive_branches / total_branches * 100 ELSE 0.0 END AS inactive_branch_percentage,
  CASE WHEN total_branches > 0 THEN active_branches / total_branches * 100 ELSE 0.0 END AS operational_branch_percentage,
  CASE WHEN total_branches > 0 THEN active_branches / total_branches * 100 ELSE 0.0 END AS branch_performance_percentage
FROM bp
