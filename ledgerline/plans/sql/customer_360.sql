-- Customer profile per history version: name, age, income band, active flag.
WITH
cuc AS (SELECT trim(customer_id, ' ' || chr(9)) AS customer_id, trim(branch_id, ' ' || chr(9)) AS branch_id, trim(first_name, ' ' || chr(9)) AS first_name, trim(last_name, ' ' || chr(9)) AS last_name, upper(left(trim(gender, ' ' || chr(9)),1)) || lower(substr(trim(gender, ' ' || chr(9)),2)) AS gender, CAST(try_strptime(trim(dob, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS dob, trim(mobile_number, ' ' || chr(9)) AS mobile_number, lower(trim(email, ' ' || chr(9))) AS email, trim(pan_number, ' ' || chr(9)) AS pan_number, trim(aadhaar_number, ' ' || chr(9)) AS aadhaar_number, trim(occupation, ' ' || chr(9)) AS occupation, CASE WHEN regexp_full_match(trim(annual_income, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual_income, ' ' || chr(9)) AS DOUBLE) END AS annual_income, trim(city, ' ' || chr(9)) AS city, trim(state, ' ' || chr(9)) AS state, upper(trim(customer_status, ' ' || chr(9))) AS customer_status, file_name, landed_at FROM customer_master),
scu AS (SELECT * FROM (SELECT * FROM cuc WHERE customer_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC, branch_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, dob NULLS FIRST, mobile_number NULLS FIRST, email NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, occupation NULLS FIRST, annual_income NULLS FIRST, city NULLS FIRST, state NULLS FIRST, customer_status NULLS FIRST) = 1),
cev AS (SELECT trim(event_id, ' ' || chr(9)) AS event_id, lower(trim(operation, ' ' || chr(9))) AS operation, trim(customer_id, ' ' || chr(9)) AS customer_id,
  lower(trim(attribute, ' ' || chr(9))) AS attribute, trim(new_value, ' ' || chr(9)) AS new_value, try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts, try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts,
  file_name, landed_at FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'customer'),
cue AS (SELECT * FROM (SELECT * FROM cev WHERE operation IN ('insert','update','delete') AND customer_id <> '' AND change_ts IS NOT NULL) QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, operation NULLS FIRST, customer_id NULLS FIRST, attribute NULLS FIRST, new_value NULLS FIRST, change_ts NULLS FIRST, event_ts NULLS FIRST) = 1),
cai AS (SELECT cue.customer_id, scu.branch_id, scu.first_name, scu.last_name, scu.gender, scu.dob, scu.mobile_number, scu.email, scu.pan_number, scu.aadhaar_number, scu.occupation, scu.annual_income, scu.city, scu.state, scu.customer_status, cue.operation AS _op, cue.change_ts AS _seq, cue.event_id AS _eid FROM cue LEFT JOIN scu ON cue.customer_id = scu.customer_id),
ccn AS (SELECT * FROM cai QUALIFY row_number() OVER (PARTITION BY customer_id, _seq ORDER BY _eid DESC NULLS LAST) = 1),
chs AS (SELECT customer_id, branch_id, first_name, last_name, gender, dob, mobile_number, email, pan_number, aadhaar_number, occupation, annual_income, city, state, customer_status, _seq AS __START_AT, lead(_seq) OVER (PARTITION BY customer_id ORDER BY _seq) AS __END_AT, _op FROM ccn),
cvh AS (SELECT * EXCLUDE (_op) FROM chs WHERE _op IN ('insert','update'))
SELECT customer_id, branch_id, first_name, last_name, gender, dob, mobile_number, email, pan_number, aadhaar_number, occupation, annual_income, city, state, customer_status, __START_AT AS effective_start, __END_AT AS effective_end, __END_AT IS NULL AS is_current,
  concat_ws(' ', trim(first_name), trim(last_name)) AS customer_name, CAST((year(DATE '2024-04-01') - year(dob) - CASE WHEN strftime(DATE '2024-04-01', '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END) AS INTEGER) AS age,
  CASE WHEN annual_income IS NULL THEN 'UNKNOWN' WHEN annual_income < 500000 THEN 'LOW' WHEN annual_income < 1500000 THEN 'MEDIUM'
       WHEN annual_income < 3000000 THEN 'HIGH' ELSE 'VERY_HIGH' END AS income_category,
  CASE WHEN __END_AT IS NULL THEN customer_status = 'ACTIVE' ELSE false END AS customer_active_flag
FROM cvh
