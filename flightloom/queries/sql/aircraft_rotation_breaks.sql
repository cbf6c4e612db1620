WITH legs AS (
    SELECT leg.flight_id, aircraft_id, leg.scheduled_departure_ts, leg.origin_airport,
           earlier.flight_id AS previous_flight_id,
           earlier.destination_airport AS previous_destination,
           earlier.scheduled_arrival_ts AS previous_arrival_ts
    FROM {{current_flights}} AS leg
    JOIN {{current_flights}} AS earlier USING (aircraft_id)
    WHERE earlier.scheduled_departure_ts < leg.scheduled_departure_ts
    QUALIFY row_number() OVER (
        PARTITION BY leg.raw_flight_id
        ORDER BY earlier.scheduled_departure_ts DESC, earlier.scheduled_arrival_ts DESC,
                 earlier.flight_id DESC, earlier.destination_airport DESC NULLS LAST) = 1
)
SELECT *,
       coalesce(previous_destination != origin_airport, false) AS elsewhere,
       previous_arrival_ts > scheduled_departure_ts AS still_flying
FROM legs
WHERE elsewhere OR still_flying
