SELECT scheduled_departure_ts::DATE AS flight_date, count(*) AS total_flights
FROM {{operations}}
GROUP BY ALL
