-- Each clean assignment of a person with each clean flight of its id.
SELECT duty_start_ts, duty_end_ts, flight_id, crew_id, raw_flight_id
FROM {{clean_crew}}
JOIN {{current_flights}} USING (flight_id)
WHERE crew_id IS NOT NULL
