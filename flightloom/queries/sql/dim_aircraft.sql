SELECT * EXCLUDE (tail_number, maintenance_status, manufacture_year)
FROM {{clean_aircraft}}
