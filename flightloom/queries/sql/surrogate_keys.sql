SELECT row_number() OVER (
           ORDER BY assignment_id, flight_id, crew_id, crew_role, base_airport, certification_type,
                    duty_start_ts, duty_end_ts, assignment_status) AS assignment_key, *
FROM {{clean_crew}}
