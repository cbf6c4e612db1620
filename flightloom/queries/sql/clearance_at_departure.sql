SELECT DISTINCT ON (raw_flight_id) flight_id, flight.aircraft_id, scheduled_departure_ts,
       maintenance_event_id, clearance_ts, status, status IS NOT DISTINCT FROM 'CLEARED' AS cleared
FROM {{current_flights}} AS flight
LEFT JOIN {{clean_maintenance}} AS decision
       ON decision.aircraft_id = flight.aircraft_id AND clearance_ts <= scheduled_departure_ts
ORDER BY clearance_ts DESC, maintenance_event_id DESC, status DESC NULLS LAST
