SELECT flight_id, origin_airport, destination_airport, scheduled_departure_ts, gate_number,
       readiness_status, coalesce(people, 0) AS crew_count, coalesce(alerts, 0) AS alert_count,
       max_delay
FROM {{clean_flights}}
LEFT JOIN (SELECT DISTINCT ON (flight_id) flight_id, gate_number FROM {{clean_gates}}
           ORDER BY allocation_ts DESC NULLS LAST, gate_number NULLS LAST) USING (flight_id)
LEFT JOIN (SELECT DISTINCT ON (flight_id) flight_id, readiness_status FROM {{clean_turnarounds}}
           ORDER BY turnaround_end_ts DESC, readiness_status) USING (flight_id)
LEFT JOIN (SELECT flight_id, count(DISTINCT crew_id) AS people
           FROM {{clean_crew}} GROUP BY ALL) USING (flight_id)
LEFT JOIN (SELECT flight_id, count(DISTINCT alert_id) AS alerts
           FROM {{clean_alerts}} GROUP BY ALL) USING (flight_id)
LEFT JOIN {{worst_delays}} USING (flight_id)
