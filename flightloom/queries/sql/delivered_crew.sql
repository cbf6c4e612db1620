-- The typed rows that delivered crew files load.
SELECT file_name, fields[1] AS assignment_id, fields[2] AS flight_id, fields[3] AS crew_id,
       fields[4] AS crew_role, fields[5] AS base_airport, fields[6] AS certification_type,
       try_cast(fields[7] AS TIMESTAMP) AS duty_start_ts,
       try_cast(fields[8] AS TIMESTAMP) AS duty_end_ts,
       fields[9] AS assignment_status
FROM {{good_csv_lines}}
WHERE feed = 'crew_assignments'
