FROM crew_assignments
WHERE assignment_id || flight_id || crew_role IS NULL OR duty_start_ts >= duty_end_ts
