SELECT unnest([origin_airport, destination_airport]) AS airport_code
FROM {{clean_flights}}
UNION SELECT airport_code FROM {{clean_gates}}
UNION SELECT airport_code FROM {{clean_turnarounds}}
