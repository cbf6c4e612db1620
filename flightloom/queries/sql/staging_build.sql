WITH sizes (feed, raw_rows, in_both) AS (
    SELECT 'aircraft', count(*), 0 FROM aircraft_master
    UNION ALL SELECT 'flights', count(*), count(*) FILTER (kept AND place > 1)
              FROM {{ranked_flights}}
    UNION ALL SELECT 'crew', count(*), 0 FROM crew_assignments
    UNION ALL SELECT 'gates', count(*), 0 FROM gate_allocations
    UNION ALL SELECT 'turnarounds', count(*), 0 FROM turnaround_logs
    UNION ALL SELECT 'maintenance', count(*), 0 FROM maintenance_clearances
    UNION ALL SELECT 'events', count(*), 0 FROM {{flat_events}}
    UNION ALL SELECT 'alerts', count(*), 0 FROM disruption_alerts
), staged AS {{staging_sizes}}
SELECT feed, raw_rows, clean.row_count AS clean_rows, rejected.row_count AS rejected_rows, in_both,
       raw_rows - clean_rows - rejected_rows + in_both AS in_neither
FROM sizes
JOIN staged AS clean ON clean.relation = 'clean_' || feed
JOIN staged AS rejected ON rejected.relation = 'rejected_' || feed
