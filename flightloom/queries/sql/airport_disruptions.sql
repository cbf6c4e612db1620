SELECT origin_airport, total_flights AS disruptions
FROM {{origin_punctuality}}
