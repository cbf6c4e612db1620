SELECT aircraft_id, count(*) AS total_events, count(*) FILTER (status = 'CLEARED') AS cleared_events
FROM {{fact_maintenance_clearance}}
GROUP BY ALL
