SELECT crew_id, distinct_flights
FROM {{dim_crew}}
JOIN (SELECT crew_id, count(DISTINCT raw_flight_id) AS distinct_flights
      FROM {{flown_duties}} GROUP BY ALL) USING (crew_id)
