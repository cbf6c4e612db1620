SELECT * EXCLUDE (raw_flight_id)
FROM {{current_flights}}
