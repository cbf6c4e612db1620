FROM {{flat_events}}
SELECT * REPLACE (
    upper(event_type) AS event_type, upper(status_code) AS status_code,
    upper(delay_reason) AS delay_reason)
WHERE COLUMNS('_id$') IS NOT NULL AND status_code <> 'UNKNOWN_STATUS'
