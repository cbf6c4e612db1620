SELECT count(DISTINCT raw_flight_id) AS event_flights, count(*) AS event_rows,
       (SELECT count(*) FROM {{operations}}) AS operation_rows
FROM {{disruptions}}
