FROM {{flat_alerts}}
SELECT * REPLACE (upper(alert_type) AS alert_type, upper(severity) AS severity)
WHERE COLUMNS(['alert_id', 'flight_id', 'impacted_airport']) IS NOT NULL
