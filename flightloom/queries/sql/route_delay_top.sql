SELECT origin_airport || '-' || destination_airport AS route, avg(delay_minutes) AS avg_delay
FROM {{disruptions}}
GROUP BY ALL
ORDER BY avg_delay DESC, route NULLS LAST
LIMIT 10
