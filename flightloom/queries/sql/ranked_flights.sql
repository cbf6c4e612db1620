-- Every raw flight with its verdict, and its place among all versions and among equally valid ones.
WITH judged AS (
    SELECT *, row_number() OVER () AS copy,
           flight_id || aircraft_id IS NOT NULL
               AND scheduled_departure_ts < scheduled_arrival_ts AS valid
    FROM flights_scheduled
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_id
        ORDER BY scheduled_departure_ts DESC NULLS FIRST, flight_number, origin_airport,
                 destination_airport, route_code, aircraft_id, scheduled_arrival_ts, service_type,
                 scheduled_status, copy) AS place
    FROM judged
)
SELECT * EXCLUDE (copy),
       valid IS TRUE AND place = min(place) OVER (PARTITION BY flight_id, valid) AS kept
FROM placed
