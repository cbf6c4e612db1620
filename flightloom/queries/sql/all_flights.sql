-- The flights table plus the rows that its delivered files load.
FROM flights_scheduled
UNION ALL SELECT * EXCLUDE (file_name)
FROM {{delivered_flights}}
