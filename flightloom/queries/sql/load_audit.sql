SELECT 'FLIGHTS_SCHEDULED' AS table_name, TIMESTAMP '2026-06-01' AS load_ts,
       count(*) AS total_records, count(*) FILTER (kept) AS valid_records,
       count(*) FILTER (place > 1 OR NOT valid) AS invalid_records
FROM {{ranked_flights}}
