SELECT duty_start_ts, duty_end_ts, flight_id, crew_id
FROM {{flown_duties}}
JOIN {{dim_crew}} USING (crew_id)
