SELECT aircraft_type, avg(delay_minutes) AS avg_delay
FROM {{disruptions}}
JOIN {{operations}} USING (raw_flight_id)
GROUP BY ALL
