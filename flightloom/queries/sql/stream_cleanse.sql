SELECT 'aircraft' AS feed, count(*) AS clean_rows, count(DISTINCT aircraft_id) AS distinct_ids
FROM {{clean_aircraft}}
UNION ALL SELECT 'crew', count(*), count(DISTINCT assignment_id) FROM {{clean_crew}}
UNION ALL SELECT 'gates', count(*), count(DISTINCT gate_allocation_id) FROM {{clean_gates}}
UNION ALL SELECT 'turnarounds', count(*), count(DISTINCT turnaround_id) FROM {{clean_turnarounds}}
UNION ALL SELECT 'maintenance', count(*), count(DISTINCT maintenance_event_id)
          FROM {{clean_maintenance}}
UNION ALL SELECT 'events', count(*), count(DISTINCT event_id) FROM {{clean_events}}
UNION ALL SELECT 'alerts', count(*), count(DISTINCT alert_id) FROM {{clean_alerts}}
