-- Disruption facts with their attributes. The raw id stands in for the flight key.
SELECT * REPLACE (coalesce(delay_minutes, 0) AS delay_minutes)
FROM {{clean_events}}
JOIN {{current_flights}} USING (flight_id)
