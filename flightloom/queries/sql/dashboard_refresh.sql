SELECT count(*) AS total_flights, count(*) FILTER (delay_minutes > 15) AS delayed_flights,
       avg(delay_minutes) AS avg_delay, count(DISTINCT raw_flight_id) AS impacted_flights,
       {{readiness_breaches}} AS breaches
FROM {{disruptions}}
