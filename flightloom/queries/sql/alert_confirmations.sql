-- Each dated alert with the delays of its flight in the three hours after it.
SELECT alert_id, alert.flight_id, alert_ts, count(event_ts) > 0 AS confirmed,
       min(event_ts) AS first_delay_ts, max(delay_minutes) AS max_delay
FROM {{clean_alerts}} AS alert
LEFT JOIN (FROM {{valid_events}} WHERE delay_minutes > 15) AS delay
       ON delay.flight_id = alert.flight_id
      AND event_ts BETWEEN alert_ts AND alert_ts + INTERVAL 3 HOUR
WHERE alert_ts IS NOT NULL
GROUP BY ALL
