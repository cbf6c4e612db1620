SELECT crew_id, crew_role, base_airport, certification_type
FROM {{clean_crew}}
