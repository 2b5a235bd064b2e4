-- Customers breaking identity and profile rules, with every reason.
WITH
cuc AS (SELECT trim(customer_id, ' ' || chr(9)) AS customer_id, trim(branch_id, ' ' || chr(9)) AS branch_id, trim(first_name, ' ' || chr(9)) AS first_name, trim(last_name, ' ' || chr(9)) AS last_name, upper(left(trim(gender, ' ' || chr(9)),1)) || lower(substr(trim(gender, ' ' || chr(9)),2)) AS gender, CAST(try_strptime(trim(dob, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS dob, trim(mobile_number, ' ' || chr(9)) AS mobile_number, lower(trim(email, ' ' || chr(9))) AS email, trim(pan_number, ' ' || chr(9)) AS pan_number, trim(aadhaar_number, ' ' || chr(9)) AS aadhaar_number, trim(occupation, ' ' || chr(9)) AS occupation, CASE WHEN regexp_full_match(trim(annual_income, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(annual_income, ' ' || chr(9)) AS DOUBLE) END AS annual_income, trim(city, ' ' || chr(9)) AS city, trim(state, ' ' || chr(9)) AS state, upper(trim(customer_status, ' ' || chr(9))) AS customer_status, file_name, landed_at FROM customer_master),
scu AS (SELECT * FROM (SELECT * FROM cuc WHERE customer_id IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC, branch_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, dob NULLS FIRST, mobile_number NULLS FIRST, email NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, occupation NULLS FIRST, annual_income NULLS FIRST, city NULLS FIRST, state NULLS FIRST, customer_status NULLS FIRST) = 1)
SELECT customer_id, first_name, last_name, file_name, landed_at, quarantine_reason FROM (
  SELECT *, concat_ws(', ',
    CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
    CASE WHEN first_name IS NULL THEN 'missing first_name' END,
    CASE WHEN last_name IS NULL THEN 'missing last_name' END,
    CASE WHEN pan_number IS NULL THEN 'missing pan_number' END,
    CASE WHEN dob IS NULL OR (year(DATE '2024-04-01') - year(dob) - CASE WHEN strftime(DATE '2024-04-01', '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END) < 18 THEN 'under 18' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+\.[^@]+') THEN 'invalid email' END,
    CASE WHEN mobile_number IS NOT NULL AND NOT regexp_full_match(mobile_number, '[0-9]{10}') THEN 'invalid mobile_number' END,
    CASE WHEN aadhaar_number IS NOT NULL AND NOT regexp_full_match(regexp_replace(aadhaar_number, '\s', '', 'g'), '[0-9]{12}') THEN 'invalid aadhaar_number' END,
    CASE WHEN gender IS NOT NULL AND NOT coalesce(upper(left(gender, 1)) IN ('M','F','O'), false) THEN 'invalid gender' END,
    CASE WHEN annual_income < 0 THEN 'negative annual_income' END,
    CASE WHEN NOT coalesce(customer_status IN ('ACTIVE','INACTIVE'), false) THEN 'invalid customer_status' END) AS quarantine_reason
  FROM (SELECT * FROM scu UNION ALL SELECT * FROM cuc WHERE customer_id IS NULL)) WHERE quarantine_reason <> ''
