-- Operations, disruption facts, turnarounds at risk and alerts per origin.
WITH per_flight AS (
    SELECT origin_airport,
           (SELECT count(*) FROM {{operations}} AS flown
            WHERE flown.raw_flight_id = flight.raw_flight_id) AS flown,
           (SELECT count(*) FROM {{clean_events}} WHERE flight_id = flight.flight_id) AS facts,
           (SELECT count(*) FROM {{clean_events}}
            WHERE flight_id = flight.flight_id AND delay_minutes > 15) AS late,
           (SELECT count(*) FROM {{clean_turnarounds}}
            WHERE flight_id = flight.flight_id AND readiness_status = 'AT_RISK') AS at_risk,
           (SELECT count(*) FROM {{clean_alerts}} WHERE flight_id = flight.flight_id) AS raised
    FROM {{current_flights}} AS flight
)
SELECT origin_airport, sum(flown)::BIGINT AS operations, sum(facts)::BIGINT AS total_flights,
       sum(late)::BIGINT AS delayed_flights,
       floor(10000 * (total_flights - delayed_flights) / nullif(total_flights, 0) + 0.5) / 100
           AS on_time_percentage,
       sum(at_risk)::BIGINT AS breaches, sum(raised)::BIGINT AS alerts
FROM per_flight
GROUP BY origin_airport
