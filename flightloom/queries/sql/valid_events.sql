-- Raw events that pass their rules, tagged or not.
FROM flight_status_events
WHERE COLUMNS('_id$') IS NOT NULL AND status_code <> 'UNKNOWN_STATUS'
