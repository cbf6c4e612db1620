-- Each feed table is shadowed by itself plus its delivered rows.
WITH lines AS MATERIALIZED {{good_csv_lines}},
new_flights AS MATERIALIZED {{all_flights}},
new_crew AS MATERIALIZED {{delivered_crew}},
gate_allocations AS MATERIALIZED {{all_gates}},
flights_scheduled AS (FROM new_flights),
crew_assignments AS (FROM crew_assignments UNION ALL SELECT * EXCLUDE (file_name) FROM new_crew),
aircraft_master AS (
    FROM aircraft_master UNION ALL
    SELECT fields[1], fields[2], fields[3], fields[4], try_cast(fields[5] AS INTEGER), fields[6],
           fields[7], try_cast(fields[8] AS INTEGER)
    FROM lines WHERE feed = 'aircraft_master'),
turnaround_logs AS (
    FROM turnaround_logs UNION ALL
    SELECT fields[1], fields[2], fields[3], try_cast(fields[4] AS TIMESTAMP),
           try_cast(fields[5] AS TIMESTAMP), fields[6], fields[7], fields[8], fields[9], fields[10]
    FROM lines WHERE feed = 'turnaround_logs'),
maintenance_clearances AS (
    FROM maintenance_clearances UNION ALL
    SELECT fields[1], fields[2], try_cast(fields[3] AS TIMESTAMP), fields[4], fields[5], fields[6],
           fields[7]
    FROM lines WHERE feed = 'maintenance_clearances'),
flight_status_events AS MATERIALIZED
    (FROM flight_status_events UNION ALL FROM {{delivered_events}}),
disruption_alerts AS MATERIALIZED (FROM disruption_alerts UNION ALL FROM {{delivered_alerts}})
FROM {{origin_operations}}
