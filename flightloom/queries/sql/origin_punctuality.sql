-- Disruption facts and their punctuality per origin.
SELECT origin_airport, count(*) AS total_flights,
       count(*) FILTER (delay_minutes > 15) AS delayed_flights,
       floor(10000 * (total_flights - delayed_flights) / total_flights + 0.5) / 100
           AS on_time_percentage
FROM {{disruptions}}
GROUP BY origin_airport
