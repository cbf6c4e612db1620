WITH everything AS (
    FROM {{relation_sizes}}
    UNION ALL SELECT 'raw', 'aircraft_master', count(*) FROM aircraft_master
    UNION ALL SELECT 'raw', 'flights_scheduled', count(*) FROM flights_scheduled
    UNION ALL SELECT 'raw', 'crew_assignments', count(*) FROM crew_assignments
    UNION ALL SELECT 'raw', 'gate_allocations', count(*) FROM gate_allocations
    UNION ALL SELECT 'raw', 'turnaround_logs', count(*) FROM turnaround_logs
    UNION ALL SELECT 'raw', 'maintenance_clearances', count(*) FROM maintenance_clearances
    UNION ALL SELECT 'raw', 'flight_status_events', count(*) FROM flight_status_events
    UNION ALL SELECT 'raw', 'disruption_alerts', count(*) FROM disruption_alerts
)
SELECT 'DATA_ENGINEER_ROLE' AS role, *, 0::BIGINT AS masked_rows
FROM everything
UNION ALL
SELECT 'READ_ONLY_ROLE', layer, relation,
       if(relation = 'kpi_crew_utilization', least(row_count, 1), row_count) AS visible_rows,
       if(relation IN ('dim_crew', 'kpi_crew_utilization'), visible_rows, 0)
FROM everything
WHERE layer = 'curated'
