-- The gates table plus the rows that its delivered files load.
FROM gate_allocations
UNION ALL
SELECT fields[1], fields[2], fields[3], fields[4], fields[5], fields[6],
       try_cast(fields[7] AS TIMESTAMP)
FROM {{good_csv_lines}}
WHERE feed = 'gate_allocations'
