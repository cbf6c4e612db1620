-- The typed rows that delivered flight files load.
SELECT file_name, fields[1] AS flight_id, fields[2] AS flight_number, fields[3] AS origin_airport,
       fields[4] AS destination_airport, fields[5] AS route_code, fields[6] AS aircraft_id,
       try_cast(fields[7] AS TIMESTAMP) AS scheduled_departure_ts,
       try_cast(fields[8] AS TIMESTAMP) AS scheduled_arrival_ts,
       fields[9] AS service_type, fields[10] AS scheduled_status
FROM {{good_csv_lines}}
WHERE feed = 'flights_scheduled'
