SELECT flight_id, delay_minutes, event_type
FROM {{disruptions}}
WHERE delay_minutes > 30
ORDER BY delay_minutes DESC, flight_id, event_type NULLS LAST
LIMIT 20
