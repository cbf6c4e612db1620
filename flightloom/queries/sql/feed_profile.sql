-- A row of weight 0 keeps the columns of an empty table in sight.
WITH events AS (
    SELECT * EXCLUDE (ops_context, tags), ops_context.gate AS "ops_context.gate",
           ops_context.terminal AS "ops_context.terminal",
           ops_context.source_system AS "ops_context.source_system"
    FROM flight_status_events
), cells AS (
    SELECT 'aircraft_master' AS table_name, * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM aircraft_master UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'flights_scheduled', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM flights_scheduled UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'crew_assignments', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM crew_assignments UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'turnaround_logs', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM turnaround_logs UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'gate_allocations', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM gate_allocations UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'maintenance_clearances', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM maintenance_clearances UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'disruption_alerts', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM disruption_alerts UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'flight_status_events', * FROM (
        SELECT 1 AS n, COLUMNS(*)::VARCHAR FROM events UNION ALL BY NAME SELECT 0 AS n
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL SELECT 'flight_status_events', 1, 'tags', unnest(tags) FROM flight_status_events
    UNION ALL SELECT 'flight_status_events', 0, 'tags', NULL
), counted AS (
    SELECT table_name, column_name, value, sum(n)::BIGINT AS n,
           NOT regexp_matches(column_name, '_(ts|min|minutes|capacity|year)$') AS is_text
    FROM cells GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_count,
       if(is_text, sum(if(trim(value, ' ') = '', n, 0)), NULL)::BIGINT AS blank_count,
       if(is_text, count(DISTINCT upper(trim(value, ' '))), NULL) AS tidy_distinct_count,
       if(is_text, first(value ORDER BY value IS NULL, n DESC, value), NULL) AS top_value,
       if(is_text, max(if(value IS NULL, 0, n)), NULL) AS top_count
FROM counted
GROUP BY table_name, column_name, is_text
