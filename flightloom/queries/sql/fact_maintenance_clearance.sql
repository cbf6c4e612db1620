SELECT clearance_ts, status, aircraft_id
FROM {{clean_maintenance}}
JOIN {{clean_aircraft}} USING (aircraft_id)
