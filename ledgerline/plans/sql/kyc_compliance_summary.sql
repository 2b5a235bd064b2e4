-- One-row verification compliance summary with rates.
WITH
kc AS (SELECT nullif(trim(kyc_id, ' ' || chr(9)), '') AS kyc_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, upper(nullif(trim(document_type, ' ' || chr(9)), '')) AS document_type,
  upper(nullif(trim(pan_number, ' ' || chr(9)), '')) AS pan_number, nullif(regexp_replace(aadhaar_number, '\s', '', 'g'), '') AS aadhaar_number,
  CAST(try_strptime(trim(verification_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS verification_date, nullif(trim(verified_by, ' ' || chr(9)), '') AS verified_by, upper(nullif(trim(status, ' ' || chr(9)), '')) AS status,
  CASE WHEN upper(nullif(trim(document_type, ' ' || chr(9)), '')) IS NULL OR upper(nullif(trim(status, ' ' || chr(9)), '')) IS NULL THEN NULL ELSE upper(nullif(trim(document_type, ' ' || chr(9)), '')) = 'PAN' AND upper(nullif(trim(status, ' ' || chr(9)), '')) = 'VERIFIED' END AS pan_verified,
  CASE WHEN upper(nullif(trim(document_type, ' ' || chr(9)), '')) IS NULL OR upper(nullif(trim(status, ' ' || chr(9)), '')) IS NULL THEN NULL ELSE upper(nullif(trim(document_type, ' ' || chr(9)), '')) = 'AADHAAR' AND upper(nullif(trim(status, ' ' || chr(9)), '')) = 'VERIFIED' END AS aadhaar_verified,
  CASE WHEN upper(nullif(trim(status, ' ' || chr(9)), '')) IN ('VERIFIED','PENDING','REJECTED') THEN upper(nullif(trim(status, ' ' || chr(9)), '')) ELSE 'UNKNOWN' END AS kyc_status,
  CAST(NULL AS DATE) AS expiry_date, file_name, landed_at FROM kyc_records),
sk AS (SELECT * FROM (SELECT * FROM kc WHERE (customer_id IS NOT NULL AND kyc_id IS NOT NULL AND kyc_status <> 'UNKNOWN')) QUALIFY row_number() OVER (PARTITION BY kyc_id ORDER BY landed_at DESC, file_name DESC, customer_id NULLS FIRST, document_type NULLS FIRST, pan_number NULLS FIRST, aadhaar_number NULLS FIRST, verification_date NULLS FIRST, verified_by NULLS FIRST, status NULLS FIRST, pan_verified NULLS FIRST, aadhaar_verified NULLS FIRST, kyc_status NULLS FIRST, expiry_date NULLS FIRST) = 1),
ks AS (SELECT customer_id, max(CASE WHEN pan_verified THEN 1 ELSE 0 END)::INTEGER AS pan_verified_flag,
  max(CASE WHEN aadhaar_verified THEN 1 ELSE 0 END)::INTEGER AS aadhaar_verified_flag,
  max(CASE WHEN kyc_status = 'VERIFIED' THEN 1 ELSE 0 END)::INTEGER AS verified_flag,
  max(CASE WHEN kyc_status = 'PENDING' THEN 1 ELSE 0 END)::INTEGER AS pending_flag,
  max(CASE WHEN kyc_status = 'REJECTED' THEN 1 ELSE 0 END)::INTEGER AS rejected_flag FROM sk GROUP BY customer_id),
kt AS (SELECT count(*)::BIGINT AS total_customers,
  sum(verified_flag)::BIGINT AS verified_customers, sum(pending_flag)::BIGINT AS pending_customers, sum(rejected_flag)::BIGINT AS rejected_customers,
  sum(pan_verified_flag)::BIGINT AS pan_verified_customers, sum(aadhaar_verified_flag)::BIGINT AS aadhaar_verified_customers,
  count(*) FILTER (WHERE pan_verified_flag = 1 AND aadhaar_verified_flag = 1 AND verified_flag = 1)::BIGINT AS fully_compliant_customers FROM ks)
SELECT *,
  CASE WHEN total_customers > 0 THEN ((2 * pan_verified_customers * 10000 + total_customers) // (2 * total_customers)) / 100.0 ELSE 0.0 END AS pan_verification_rate,
  CASE WHEN total_customers > 0 THEN ((2 * aadhaar_verified_customers * 10000 + total_customers) // (2 * total_customers)) / 100.0 ELSE 0.0 END AS aadhaar_verification_rate,
  CASE WHEN total_customers > 0 THEN ((2 * fully_compliant_customers * 10000 + total_customers) // (2 * total_customers)) / 100.0 ELSE 0.0 END AS full_compliance_rate
FROM kt
