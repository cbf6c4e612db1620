WITH earlier AS {{current_flights}},
     merged AS (WITH flights_scheduled AS {{all_flights}} FROM {{current_flights}})
SELECT merged.*,
       CASE WHEN earlier.raw_flight_id IS NULL THEN 'INSERTED'
            WHEN merged IS DISTINCT FROM earlier THEN 'UPDATED' ELSE 'UNCHANGED' END AS change
FROM merged
LEFT JOIN earlier ON merged.raw_flight_id = earlier.raw_flight_id
