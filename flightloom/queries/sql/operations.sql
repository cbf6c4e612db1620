-- Operation facts with their attributes. The raw id stands in for the flight key.
SELECT namesake.raw_flight_id, flight.*, aircraft_type
FROM {{clean_flights}} AS flight
JOIN {{clean_aircraft}} AS listing ON listing.aircraft_id = flight.aircraft_id
JOIN {{current_flights}} AS namesake ON namesake.flight_id = flight.flight_id
WHERE flight.scheduled_departure_ts::DATE BETWEEN '2024-01-01' AND '2026-09-26'
