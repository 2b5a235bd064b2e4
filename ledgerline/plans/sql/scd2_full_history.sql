-- Customer history seeded by master deliveries and patched by each event's attribute.
WITH
cuc AS (SELECT trim(customer_id, ' ' || chr(9)) AS customer_id, trim(branch_id, ' ' || chr(9)) AS branch_id, trim(first_name, ' ' || chr(9)) AS first_name, trim(last_name, ' ' || chr(9)) AS last_name, upper(left(trim(gender, ' ' || chr(9)),1)) || lower(substr(trim(gender, ' ' || chr(9)),2)) AS gender, CAST(try_strptime(trim(dob, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS dob, trim(mobile_number, ' ' || chr(9)) AS mobile_number, lower(trim(email, ' ' || chr(9))) AS email, trim(pan_number, ' ' || chr(9)) AS pan_number, trim(aadhaar_number, ' ' || chr(9)) AS aadhaar_number, trim(occupation, ' ' || chr(9)) AS occupation, CASE WHEN regexp_full_match(trim(annual_income, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual_income, ' ' || chr(9)) AS DOUBLE) END AS annual_income, trim(city, ' ' || chr(9)) AS city, trim(state, ' ' || chr(9)) AS state, upper(trim(customer_status, ' ' || chr(9))) AS customer_status, file_name, landed_at FROM customer_master),
cev AS (SELECT trim(event_id, ' ' || chr(9)) AS event_id, lower(trim(operation, ' ' || chr(9))) AS operation, trim(customer_id, ' ' || chr(9)) AS customer_id,
  lower(trim(attribute, ' ' || chr(9))) AS attribute, trim(new_value, ' ' || chr(9)) AS new_value, try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts, try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts,
  file_name, landed_at FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'customer'),
cue AS (SELECT * FROM (SELECT * FROM cev WHERE operation IN ('insert','update','delete') AND customer_id <> '' AND change_ts IS NOT NULL) QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, operation NULLS FIRST, customer_id NULLS FIRST, attribute NULLS FIRST, new_value NULLS FIRST, change_ts NULLS FIRST, event_ts NULLS FIRST) = 1),
dlv AS (SELECT * FROM cuc WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY file_name DESC, branch_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, dob NULLS FIRST, mobile_number NULLS FIRST, email NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, occupation NULLS FIRST, annual_income NULLS FIRST, city NULLS FIRST, state NULLS FIRST, customer_status NULLS FIRST) = 1),
cnt AS (SELECT * FROM cue QUALIFY row_number() OVER (PARTITION BY customer_id, change_ts ORDER BY event_id DESC NULLS LAST, operation DESC, attribute DESC NULLS LAST, new_value DESC NULLS LAST) = 1),
rec AS (SELECT customer_id, landed_at AS _time, 0 AS _rank, CAST(NULL AS VARCHAR) AS _eid, 'insert' AS _op, branch_id, true AS _s_branch_id, first_name, true AS _s_first_name, last_name, true AS _s_last_name, gender, true AS _s_gender, dob, true AS _s_dob, mobile_number, true AS _s_mobile_number, email, true AS _s_email, pan_number, true AS _s_pan_number, aadhaar_number, true AS _s_aadhaar_number, occupation, true AS _s_occupation, annual_income, true AS _s_annual_income, city, true AS _s_city, state, true AS _s_state, customer_status, true AS _s_customer_status FROM dlv UNION ALL SELECT customer_id, change_ts, 1, event_id, operation, CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'branch_id', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'first_name', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'last_name', false), CASE WHEN operation = 'delete' THEN NULL ELSE upper(left(trim(_new, ' ' || chr(9)),1)) || lower(substr(trim(_new, ' ' || chr(9)),2)) END, operation = 'delete' OR coalesce(attribute = 'gender', false), CASE WHEN operation = 'delete' THEN NULL ELSE CAST(try_strptime(trim(_new, ' ' || chr(9)), '%Y-%m-%d') AS DATE) END, operation = 'delete' OR coalesce(attribute = 'dob', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'mobile_number', false), CASE WHEN operation = 'delete' THEN NULL ELSE lower(trim(_new, ' ' || chr(9))) END, operation = 'delete' OR coalesce(attribute = 'email', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'pan_number', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'aadhaar_number', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'occupation', false), CASE WHEN operation = 'delete' THEN NULL ELSE CASE WHEN regexp_full_match(trim(_new, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(_new, ' ' || chr(9)) AS DOUBLE) END END, operation = 'delete' OR coalesce(attribute = 'annual_income', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'city', false), CASE WHEN operation = 'delete' THEN NULL ELSE trim(_new, ' ' || chr(9)) END, operation = 'delete' OR coalesce(attribute = 'state', false), CASE WHEN operation = 'delete' THEN NULL ELSE upper(trim(_new, ' ' || chr(9))) END, operation = 'delete' OR coalesce(attribute = 'customer_status', false) FROM (SELECT *, new_value AS _new FROM cnt)),
car AS (SELECT customer_id, _time, _rank, _eid, _op, (last_value(CASE WHEN _s_branch_id THEN struct_pack(v := branch_id) END IGNORE NULLS) OVER w).v AS branch_id, (last_value(CASE WHEN _s_first_name THEN struct_pack(v := first_name) END IGNORE NULLS) OVER w).v AS first_name, (last_value(CASE WHEN _s_last_name THEN struct_pack(v := last_name) END IGNORE NULLS) OVER w).v AS last_name, (last_value(CASE WHEN _s_gender THEN struct_pack(v := gender) END IGNORE NULLS) OVER w).v AS gender, (last_value(CASE WHEN _s_dob THEN struct_pack(v := dob) END IGNORE NULLS) OVER w).v AS dob, (last_value(CASE WHEN _s_mobile_number THEN struct_pack(v := mobile_number) END IGNORE NULLS) OVER w).v AS mobile_number, (last_value(CASE WHEN _s_email THEN struct_pack(v := email) END IGNORE NULLS) OVER w).v AS email, (last_value(CASE WHEN _s_pan_number THEN struct_pack(v := pan_number) END IGNORE NULLS) OVER w).v AS pan_number, (last_value(CASE WHEN _s_aadhaar_number THEN struct_pack(v := aadhaar_number) END IGNORE NULLS) OVER w).v AS aadhaar_number, (last_value(CASE WHEN _s_occupation THEN struct_pack(v := occupation) END IGNORE NULLS) OVER w).v AS occupation, (last_value(CASE WHEN _s_annual_income THEN struct_pack(v := annual_income) END IGNORE NULLS) OVER w).v AS annual_income, (last_value(CASE WHEN _s_city THEN struct_pack(v := city) END IGNORE NULLS) OVER w).v AS city, (last_value(CASE WHEN _s_state THEN struct_pack(v := state) END IGNORE NULLS) OVER w).v AS state, (last_value(CASE WHEN _s_customer_status THEN struct_pack(v := customer_status) END IGNORE NULLS) OVER w).v AS customer_status, lead(_time) OVER w2 AS _next FROM rec WINDOW w AS (PARTITION BY customer_id ORDER BY _time, _rank, _eid NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), w2 AS (PARTITION BY customer_id ORDER BY _time, _rank, _eid NULLS FIRST))
SELECT customer_id, branch_id, first_name, last_name, gender, dob, mobile_number, email, pan_number, aadhaar_number, occupation, annual_income, city, state, customer_status, _time AS __START_AT, _next AS __END_AT FROM car WHERE _op IN ('insert','update') AND (_next IS NULL OR _next > _time)
