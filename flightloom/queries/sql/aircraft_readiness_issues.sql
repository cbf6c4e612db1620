SELECT aircraft_id, count(*) AS issues
FROM {{fact_maintenance_clearance}}
WHERE status <> 'CLEARED'
GROUP BY ALL
