FROM maintenance_clearances
WHERE maintenance_event_id || aircraft_id IS NULL
