-- Distinct valid events per airport and clock hour.
SELECT airport AS airport_code, date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count,
       count(*) FILTER (delay > 15) AS delayed_events, max(delay) AS max_delay
FROM (SELECT DISTINCT event_id, event_ts, upper(trim(airport_code, ' ')) AS airport,
             coalesce(delay_minutes, 0) AS delay
      FROM {{valid_events}} WHERE event_ts IS NOT NULL)
GROUP BY ALL
