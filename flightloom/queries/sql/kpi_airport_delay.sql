SELECT origin_airport, delayed_flights
FROM {{origin_punctuality}}
WHERE delayed_flights > 0
