-- Clean flights with the raw id that each came from.
FROM {{ranked_flights}}
SELECT flight_id AS raw_flight_id, * EXCLUDE (valid, place, kept) REPLACE (
    upper(trim(flight_id, ' ')) AS flight_id,
    trim(flight_number, ' ') AS flight_number,
    upper(trim(origin_airport, ' ')) AS origin_airport,
    upper(trim(destination_airport, ' ')) AS destination_airport,
    trim(route_code, ' ') AS route_code,
    upper(trim(aircraft_id, ' ')) AS aircraft_id,
    upper(trim(service_type, ' ')) AS service_type,
    upper(trim(scheduled_status, ' ')) AS scheduled_status)
WHERE kept
