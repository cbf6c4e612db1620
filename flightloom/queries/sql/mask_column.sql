SELECT 'DATA_ENGINEER_ROLE' AS role, *
FROM {{dim_crew}}
UNION ALL SELECT 'READ_ONLY_ROLE', * REPLACE ('***MASKED***' AS crew_id) FROM {{dim_crew}}
