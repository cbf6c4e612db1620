FROM {{flat_alerts}}
UNION ALL FROM {{load_alert_files}}
