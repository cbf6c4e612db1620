WITH RECURSIVE flights AS MATERIALIZED (
    SELECT *, max_delay > 15 AS delayed FROM {{current_flights}} JOIN {{worst_delays}} USING (flight_id)
), open_work AS (
    UNPIVOT (SELECT flight_id, COLUMNS('_complete_flag') FROM {{clean_turnarounds}})
    ON COLUMNS('_complete_flag') INTO NAME flag VALUE answer
), traits AS MATERIALIZED (
    SELECT raw_flight_id, delayed, unnest([
        'origin_airport=' || origin_airport,
        'destination_airport=' || destination_airport,
        'month=' || month(scheduled_departure_ts),
        'hour=' || hour(scheduled_departure_ts),
        'aircraft_type=' || (SELECT min(aircraft_type) FROM {{clean_aircraft}}
                             WHERE aircraft_id = flights.aircraft_id)]) AS trait
    FROM flights
    UNION
    SELECT raw_flight_id, delayed, flag || '=N'
    FROM flights JOIN open_work USING (flight_id)
    WHERE answer IN ('N', 'NO')
), subsets AS (
    SELECT raw_flight_id, delayed, trait AS pattern, trait AS last FROM traits WHERE trait IS NOT NULL
    UNION ALL
    SELECT raw_flight_id, delayed, pattern || ' & ' || trait, trait
    FROM subsets JOIN traits USING (raw_flight_id, delayed)
    WHERE trait > last
)
SELECT pattern, count(*) AS flights, count(*) FILTER (delayed) AS delayed_flights,
       avg(delayed::INTEGER) / (SELECT avg(delayed::INTEGER) FROM flights) AS lift
FROM subsets
GROUP BY pattern
HAVING delayed_flights >= 5 AND 100 * delayed_flights >= (SELECT count(*) FROM flights WHERE delayed)
