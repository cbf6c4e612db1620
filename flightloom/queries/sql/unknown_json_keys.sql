WITH uses AS (
    SELECT feed, file_name, unnest(list_distinct(json_keys(src))) AS json_key,
           CASE feed
               WHEN 'flight_status_events' THEN [
                   'event_id', 'flight_id', 'event_ts', 'event_type', 'status_code', 'delay_reason',
                   'delay_minutes', 'airport_code', 'ops_context', 'tags']
               WHEN 'disruption_alerts' THEN [
                   'alert_id', 'flight_id', 'alert_ts', 'alert_type', 'severity',
                   'impacted_airport', 'sla_threshold_min', 'current_delay_estimate_min',
                   'recommendation']
               ELSE []
           END AS declared
    FROM {{json_documents}}
)
SELECT feed, json_key, count(*) AS documents, count(DISTINCT file_name) AS files,
       if(list_contains(declared, lower(json_key)), lower(json_key), NULL) AS resembles
FROM uses
WHERE NOT list_contains(declared, json_key)
GROUP BY ALL
