SELECT flight_id, count(*) AS row_count
FROM {{operations}}
GROUP BY raw_flight_id, flight_id
HAVING row_count > 1
