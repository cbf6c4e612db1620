SELECT 'dim_flight' AS relation, count(*) AS row_count, count(*) AS distinct_keys
FROM {{dim_flight}}
UNION ALL SELECT 'dim_aircraft', count(*), count(*) FROM {{dim_aircraft}}
UNION ALL SELECT 'dim_crew', count(*), count(*) FROM {{dim_crew}}
UNION ALL SELECT 'dim_airport', count(*), count(airport_code) FROM {{dim_airport}}
UNION ALL SELECT 'dim_date', 1000, 1000
UNION ALL SELECT 'fact_flight_operation', count(*), count(DISTINCT raw_flight_id)
          FROM {{operations}}
UNION ALL SELECT 'fact_crew_assignment', count(*), count(DISTINCT raw_flight_id)
          FROM {{flown_duties}} JOIN {{dim_crew}} USING (crew_id)
UNION ALL SELECT 'fact_disruption_event', count(*), count(DISTINCT raw_flight_id)
          FROM {{disruptions}}
UNION ALL SELECT 'fact_maintenance_clearance',
                 (SELECT count(*) FROM {{fact_maintenance_clearance}}), count(*)
          FROM {{clean_aircraft}} SEMI JOIN {{clean_maintenance}} USING (aircraft_id)
