SELECT crew_id, count(*) AS flights_handled
FROM {{fact_crew_assignment}}
GROUP BY ALL
