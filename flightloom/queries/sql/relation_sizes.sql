-- The number of rows of every staging and curated relation.
SELECT 'stg' AS layer, relation, row_count
FROM {{staging_sizes}}
UNION ALL SELECT 'curated', relation, row_count FROM {{curated_build}}
UNION ALL SELECT 'curated', 'kpi_on_time_performance', count(*) FROM {{kpi_on_time_performance}}
UNION ALL SELECT 'curated', 'kpi_airport_delay', count(*) FROM {{kpi_airport_delay}}
UNION ALL SELECT 'curated', 'kpi_crew_utilization', count(*) FROM {{kpi_crew_utilization}}
UNION ALL SELECT 'curated', 'kpi_maintenance', count(*) FROM {{kpi_maintenance}}
UNION ALL SELECT 'curated', 'kpi_flight_trend', count(*) FROM {{kpi_flight_trend}}
