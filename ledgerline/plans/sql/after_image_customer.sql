-- Full customer record for each usable customer change event.
WITH cc AS (SELECT trim(customer_id, ' ' || chr(9)) AS customer_id, trim(branch_id, ' ' || chr(9)) AS branch_id, trim(first_name, ' ' || chr(9)) AS first_name, trim(last_name, ' ' || chr(9)) AS last_name, upper(left(trim(gender, ' ' || chr(9)),1)) || lower(substr(trim(gender, ' ' || chr(9)),2)) AS gender, CAST(try_strptime(trim(dob, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS dob, trim(mobile_number, ' ' || chr(9)) AS mobile_number, lower(trim(email, ' ' || chr(9))) AS email, trim(pan_number, ' ' || chr(9)) AS pan_number, trim(aadhaar_number, ' ' || chr(9)) AS aadhaar_number, trim(occupation, ' ' || chr(9)) AS occupation, CASE WHEN regexp_full_match(trim(annual_income, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual_income, ' ' || chr(9)) AS DOUBLE) END AS annual_income, trim(city, ' ' || chr(9)) AS city, trim(state, ' ' || chr(9)) AS state, upper(trim(customer_status, ' ' || chr(9))) AS customer_status, file_name, landed_at FROM customer_master),
sc AS (
  SELECT * FROM cc WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC, branch_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, dob NULLS FIRST, mobile_number NULLS FIRST, email NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, occupation NULLS FIRST, annual_income NULLS FIRST, city NULLS FIRST, state NULLS FIRST, customer_status NULLS FIRST) = 1
),
ev AS (
  SELECT trim(event_id, ' ' || chr(9)) AS event_id, lower(trim(operation, ' ' || chr(9))) AS operation, trim(customer_id, ' ' || chr(9)) AS customer_id,
         try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts,
         try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts,
         lower(trim(attribute, ' ' || chr(9))) AS attribute, trim(new_value, ' ' || chr(9)) AS new_value, file_name, landed_at
  FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'customer'
), ue AS (
  SELECT * FROM ev
  WHERE operation IN ('insert','update','delete') AND customer_id <> '' AND change_ts IS NOT NULL
  QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, operation NULLS FIRST,
          customer_id NULLS FIRST, change_ts NULLS FIRST, event_ts NULLS FIRST) = 1
),
ai AS (
  SELECT ue.customer_id, sc.branch_id, sc.first_name, sc.last_name, sc.gender, sc.dob, sc.mobile_number, sc.email, sc.pan_number, sc.aadhaar_number, sc.occupation, sc.annual_income, sc.city, sc.state, sc.customer_status, ue.operation AS _operation, ue.change_ts AS _sequence_timestamp,
         ue.event_ts AS _event_timestamp, ue.event_id AS _event_id
  FROM ue LEFT JOIN sc ON ue.customer_id = sc.customer_id
)
SELECT * FROM ai
