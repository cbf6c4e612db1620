FROM {{flat_alerts}}
WHERE alert_id || flight_id || impacted_airport IS NULL
