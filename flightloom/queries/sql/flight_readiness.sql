SELECT flight_id, readiness_status
FROM {{operations}}
JOIN {{clean_turnarounds}} USING (flight_id)
