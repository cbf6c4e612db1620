WITH RECURSIVE late AS (
    FROM {{clean_flights}} JOIN {{worst_delays}} USING (flight_id) WHERE max_delay > 15
), uses AS (
    SELECT flight_id, COLUMNS('^scheduled_.*_ts'), 'aircraft ' || aircraft_id AS resource FROM late
    UNION
    SELECT flight_id, COLUMNS('^scheduled_.*_ts'), 'crew ' || crew_id
    FROM late JOIN {{clean_crew}} USING (flight_id)
), links AS (
    SELECT unnest([inbound.flight_id, outbound.flight_id]) AS a,
           unnest([outbound.flight_id, inbound.flight_id]) AS b
    FROM uses AS inbound JOIN uses AS outbound USING (resource)
    WHERE outbound.scheduled_departure_ts
          BETWEEN inbound.scheduled_arrival_ts
              AND inbound.scheduled_arrival_ts + INTERVAL 180 MINUTE
), reachable (flight_id, other) AS (
    SELECT flight_id, flight_id FROM late
    UNION SELECT flight_id, b FROM reachable JOIN links ON other = a
)
SELECT flight_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reachable
GROUP BY ALL
