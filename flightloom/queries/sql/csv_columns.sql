-- The position, type and declared width of every column of the six CSV feeds.
WITH described AS (
    SELECT 'aircraft_master' AS feed, list((column_name, column_type)) AS declared,
           [20, 20, 100, 50, 5, 50, 10, 4] AS widths FROM (DESCRIBE aircraft_master)
    UNION ALL SELECT 'flights_scheduled', list((column_name, column_type)),
           [20, 20, 10, 10, 30, 20, NULL, NULL, 30, 30] FROM (DESCRIBE flights_scheduled)
    UNION ALL SELECT 'crew_assignments', list((column_name, column_type)),
           [20, 20, 20, 50, 10, 100, NULL, NULL, 30] FROM (DESCRIBE crew_assignments)
    UNION ALL SELECT 'gate_allocations', list((column_name, column_type)), []
           FROM (DESCRIBE gate_allocations)
    UNION ALL SELECT 'turnaround_logs', list((column_name, column_type)), []
           FROM (DESCRIBE turnaround_logs)
    UNION ALL SELECT 'maintenance_clearances', list((column_name, column_type)), []
           FROM (DESCRIBE maintenance_clearances)
)
SELECT feed, len(declared) AS field_count, place, declared[place][1] AS column_name,
       declared[place][2] AS column_type, widths[place] AS width
FROM (SELECT *, generate_subscripts(declared, 1) AS place FROM described)
