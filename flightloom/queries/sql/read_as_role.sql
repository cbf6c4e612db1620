WITH stored AS (
    SELECT 'raw.crew_assignments' AS relation, crew_id FROM crew_assignments
    UNION ALL SELECT 'stg.clean_crew', crew_id FROM {{clean_crew}}
    UNION ALL SELECT 'stg.rejected_crew', crew_id FROM {{rejected_crew}}
    UNION ALL SELECT 'curated.dim_crew', crew_id FROM {{dim_crew}}
    UNION ALL SELECT 'curated.kpi_crew_utilization', crew_id FROM {{kpi_crew_utilization}}
), seen AS (
    SELECT unnest(['DATA_ENGINEER_ROLE', 'SYSADMIN', 'ACCOUNTADMIN']) AS role, * FROM stored
    UNION ALL
    SELECT 'READ_ONLY_ROLE', relation, '***MASKED***' FROM stored WHERE relation = 'curated.dim_crew'
    UNION ALL
    SELECT DISTINCT 'READ_ONLY_ROLE', relation, '***MASKED***'
    FROM stored WHERE relation = 'curated.kpi_crew_utilization'
), reads AS (
    SELECT role, relation,
           role != 'GUEST' AND (role != 'READ_ONLY_ROLE' OR relation LIKE 'curated.%') AS allowed
    FROM unnest(['DATA_ENGINEER_ROLE', 'SYSADMIN', 'ACCOUNTADMIN', 'READ_ONLY_ROLE', 'GUEST'])
             AS roles(role),
         unnest(['raw.crew_assignments', 'stg.clean_crew', 'stg.rejected_crew', 'curated.dim_crew',
                 'curated.kpi_crew_utilization']) AS relations(relation)
)
SELECT role, relation, allowed,
       if(allowed, count(seen.role), NULL) AS row_count,
       if(allowed, count(DISTINCT crew_id), NULL) AS distinct_crew_ids,
       if(allowed, count(*) FILTER (crew_id LIKE 'CR%'), NULL) AS matching_rows
FROM reads LEFT JOIN seen USING (role, relation)
GROUP BY role, relation, allowed
