SELECT origin_airport, readiness_status, count(*) AS flights,
       count(*) FILTER (max_delay > 15) AS delayed_flights, avg(max_delay) AS avg_delay
FROM {{clean_flights}}
JOIN (SELECT flight_id, min(readiness_status) AS readiness_status
      FROM {{clean_turnarounds}} GROUP BY ALL) USING (flight_id)
JOIN {{worst_delays}} USING (flight_id)
GROUP BY ALL
