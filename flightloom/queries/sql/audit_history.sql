-- Recounts all flights at every tick.
WITH files AS (
    SELECT file_name,
           time_bucket(INTERVAL 5 MINUTE, arrived_ts - INTERVAL 1 MICROSECOND)
               + INTERVAL 5 MINUTE AS tick
    FROM staged_csv_files WHERE feed = 'flights_scheduled'
), versions AS (
    SELECT *, TIMESTAMP '-infinity' AS tick FROM flights_scheduled
    UNION ALL BY NAME FROM {{delivered_flights}} JOIN files USING (file_name)
), judged AS (
    SELECT load_ts, flight_id,
           flight_id || aircraft_id IS NOT NULL
               AND scheduled_departure_ts < scheduled_arrival_ts AS valid,
           row_number() OVER (
               PARTITION BY load_ts, flight_id
               ORDER BY scheduled_departure_ts DESC NULLS FIRST, flight_number, origin_airport,
                        destination_airport, route_code, aircraft_id, scheduled_arrival_ts) AS place
    FROM (SELECT DISTINCT tick AS load_ts FROM files) JOIN versions ON tick <= load_ts
)
SELECT 'FLIGHTS_SCHEDULED' AS table_name, load_ts, count(place) AS total_records,
       count(DISTINCT flight_id) FILTER (valid) AS valid_records,
       count(*) FILTER (place > 1 OR NOT valid) AS invalid_records
FROM (SELECT DISTINCT tick AS load_ts FROM files)
LEFT JOIN judged USING (load_ts)
GROUP BY ALL
