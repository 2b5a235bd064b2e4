-- Verification records lacking ids or with an unknown status.
WITH
kc AS (SELECT nullif(trim(kyc_id, ' ' || chr(9)), '') AS kyc_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, upper(nullif(trim(document_type, ' ' || chr(9)), '')) AS document_type,
  upper(nullif(trim(pan_number, ' ' || chr(9)), '')) AS pan_number, nullif(regexp_replace(aadhaar_number, '\s', '', 'g'), '') AS aadhaar_number,
  CAST(try_strptime(trim(verification_date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) AS verification_date, nullif(trim(verified_by, ' ' || chr(9)), '') AS verified_by, upper(nullif(trim(status, ' ' || chr(9)), '')) AS status,
  CASE WHEN upper(nullif(trim(document_type, ' ' || chr(9)), '')) IS NULL OR upper(nullif(trim(status, ' ' || chr(9)), '')) IS NULL THEN NULL ELSE upper(nullif(trim(document_type, ' ' || chr(9)), '')) = 'PAN' AND upper(nullif(trim(status, ' ' || chr(9)), '')) = 'VERIFIED' END AS pan_verified,
  CASE WHEN upper(nullif(trim(document_type, ' ' || chr(9)), '')) IS NULL OR upper(nullif(trim(status, ' ' || chr(9)), '')) IS NULL THEN NULL ELSE upper(nullif(trim(document_type, ' ' || chr(9)), '')) = 'AADHAAR' AND upper(nullif(trim(status, ' ' || chr(9)), '')) = 'VERIFIED' END AS aadhaar_verified,
  CASE WHEN upper(nullif(trim(status, ' ' || chr(9)), '')) IN ('VERIFIED','PENDING','REJECTED') THEN upper(nullif(trim(status, ' ' || chr(9)), '')) ELSE 'UNKNOWN' END AS kyc_status,
  CAST(NULL AS DATE) AS expiry_date, file_name, landed_at FROM kyc_records)
SELECT * FROM kc WHERE NOT (customer_id IS NOT NULL AND kyc_id IS NOT NULL AND kyc_status <> 'UNKNOWN')
