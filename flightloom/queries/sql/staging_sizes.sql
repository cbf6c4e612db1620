-- The number of clean and rejected rows of every feed.
SELECT 'clean_aircraft' AS relation, count(*) AS row_count FROM {{clean_aircraft}}
UNION ALL SELECT 'rejected_aircraft', count(*) FROM {{rejected_aircraft}}
UNION ALL SELECT 'clean_flights', count(*) FROM {{clean_flights}}
UNION ALL SELECT 'rejected_flights', count(*) FROM {{rejected_flights}}
UNION ALL SELECT 'clean_crew', count(*) FROM {{clean_crew}}
UNION ALL SELECT 'rejected_crew', count(*) FROM {{rejected_crew}}
UNION ALL SELECT 'clean_gates', count(*) FROM {{clean_gates}}
UNION ALL SELECT 'rejected_gates', count(*) FROM {{rejected_gates}}
UNION ALL SELECT 'clean_turnarounds', count(*) FROM {{clean_turnarounds}}
UNION ALL SELECT 'rejected_turnarounds', count(*) FROM {{rejected_turnarounds}}
UNION ALL SELECT 'clean_maintenance', count(*) FROM {{clean_maintenance}}
UNION ALL SELECT 'rejected_maintenance', count(*) FROM {{rejected_maintenance}}
UNION ALL SELECT 'clean_events', count(*) FROM {{clean_events}}
UNION ALL SELECT 'rejected_events', count(*) FROM {{rejected_events}}
UNION ALL SELECT 'clean_alerts', count(*) FROM {{clean_alerts}}
UNION ALL SELECT 'rejected_alerts', count(*) FROM {{rejected_alerts}}
