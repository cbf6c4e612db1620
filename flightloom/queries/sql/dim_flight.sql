SELECT COLUMNS('^flight_|_airport$|^route_code$')
FROM {{clean_flights}}
