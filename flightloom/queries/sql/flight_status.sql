-- The latest valid event and the worst delay of each flight id.
SELECT DISTINCT ON (flight_id) *, max(delay_minutes) OVER (PARTITION BY flight_id) AS max_delay
FROM (SELECT flight_id, event_id, event_ts, upper(status_code) AS status_code,
             coalesce(delay_minutes, 0) AS delay_minutes FROM {{valid_events}})
ORDER BY event_ts DESC NULLS LAST, event_id DESC, status_code DESC, delay_minutes DESC
