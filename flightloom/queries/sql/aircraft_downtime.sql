WITH decisions AS (
    SELECT aircraft_id, clearance_ts, status
    FROM {{clean_maintenance}}
    WHERE clearance_ts IS NOT NULL AND status IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY aircraft_id, clearance_ts ORDER BY maintenance_event_id DESC, status DESC)
), issues AS (
    SELECT *, (SELECT min(clearance_ts) FROM decisions
               WHERE aircraft_id = issue.aircraft_id AND status = 'CLEARED'
                 AND clearance_ts > issue.clearance_ts) AS end_ts
    FROM decisions AS issue
    WHERE status != 'CLEARED'
), spells AS (
    SELECT aircraft_id, min(clearance_ts) AS start_ts, end_ts, count(*) AS issues
    FROM issues GROUP BY aircraft_id, end_ts
)
SELECT aircraft_id, start_ts, end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 3600e6 AS hours,
       issues,
       (SELECT count(*) FROM {{clean_flights}}
        WHERE aircraft_id = spells.aircraft_id AND scheduled_departure_ts >= start_ts
          AND (end_ts IS NULL OR scheduled_departure_ts < end_ts)) AS flights_affected
FROM spells
