SELECT event_id, event_ts, event_type, delay_minutes, flight_id
FROM {{disruptions}}
