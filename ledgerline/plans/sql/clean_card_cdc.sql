-- Valid card change events, one per event id.
WITH
ce AS (SELECT nullif(trim(event_id, ' ' || chr(9)), '') AS event_id, lower(nullif(trim(entity, ' ' || chr(9)), '')) AS entity, lower(nullif(trim(operation, ' ' || chr(9)), '')) AS operation,
  nullif(trim(card_id, ' ' || chr(9)), '') AS card_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id, nullif(trim(account_id, ' ' || chr(9)), '') AS account_id, upper(nullif(trim(old_status, ' ' || chr(9)), '')) AS old_status,
  upper(nullif(trim(new_status, ' ' || chr(9)), '')) AS new_status, upper(nullif(trim(card_type, ' ' || chr(9)), '')) AS card_type, upper(nullif(trim(network, ' ' || chr(9)), '')) AS network,
  nullif(trim(batch_id, ' ' || chr(9)), '') AS batch_id, nullif(trim(source_system, ' ' || chr(9)), '') AS source_system, try_strptime(trim(event_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_ts, try_strptime(trim(change_timestamp, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS change_ts,
  file_name, landed_at FROM change_events WHERE lower(trim(entity, ' ' || chr(9))) = 'card'),
cv AS (SELECT * FROM (SELECT * FROM ce WHERE (event_id IS NOT NULL AND card_id IS NOT NULL AND coalesce(operation IN ('insert','update','delete'), false))) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name, entity NULLS FIRST, operation NULLS FIRST, card_id NULLS FIRST, customer_id NULLS FIRST, account_id NULLS FIRST, old_status NULLS FIRST, new_status NULLS FIRST, card_type NULLS FIRST, network NULLS FIRST, batch_id NULLS FIRST, source_system NULLS FIRST, event_ts NULLS FIRST, change_ts NULLS FIRST) = 1)
SELECT event_id, entity, operation, card_id, customer_id, account_id, old_status, new_status, card_type, network, batch_id, source_system, event_ts, change_ts, file_name, landed_at FROM cv
