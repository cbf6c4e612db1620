WITH people AS {{kpi_crew_utilization}}
SELECT unnest(['DATA_ENGINEER_ROLE', 'ACCOUNTADMIN', 'SYSADMIN']) AS role, *
FROM (FROM people ORDER BY flights_handled DESC, crew_id LIMIT 20)
UNION ALL
SELECT 'READ_ONLY_ROLE', '***MASKED***', sum(flights_handled)::BIGINT
FROM people
HAVING count(*) > 0
