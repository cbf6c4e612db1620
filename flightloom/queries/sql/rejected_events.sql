FROM {{flat_events}}
WHERE event_id || flight_id IS NULL OR status_code = 'UNKNOWN_STATUS'
