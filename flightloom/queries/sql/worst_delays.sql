-- The largest delay of each flight id.
SELECT flight_id, max(coalesce(delay_minutes, 0)) AS max_delay
FROM {{clean_events}}
GROUP BY ALL
