FROM crew_assignments
SELECT * REPLACE (
    upper(trim(assignment_id, ' ')) AS assignment_id,
    upper(trim(flight_id, ' ')) AS flight_id,
    upper(trim(crew_id, ' ')) AS crew_id,
    upper(trim(crew_role, ' ')) AS crew_role,
    upper(trim(base_airport, ' ')) AS base_airport,
    trim(certification_type, ' ') AS certification_type,
    upper(trim(assignment_status, ' ')) AS assignment_status)
WHERE COLUMNS(['assignment_id', 'flight_id', 'crew_role']) IS NOT NULL
    AND duty_start_ts < duty_end_ts
