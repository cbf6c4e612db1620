SELECT origin_airport, date_trunc('month', scheduled_departure_ts)::DATE AS month,
       count(*) AS flights, count(max_delay) AS reported_flights,
       count(*) FILTER (max_delay > 15) AS delayed_flights,
       100 * (reported_flights - delayed_flights) / nullif(reported_flights, 0)
           AS on_time_percentage
FROM {{clean_flights}}
LEFT JOIN {{worst_delays}} USING (flight_id)
GROUP BY 1, 2
