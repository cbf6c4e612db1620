-- The documents whose numbers and times can all be read.
FROM {{json_documents}}
WHERE list_bool_and(
    [value IS NULL OR try_cast(value AS DECIMAL(38, 6)) IS NOT NULL FOR value IN
     if(feed = 'flight_status_events', [src ->> 'delay_minutes'],
        [src ->> 'sla_threshold_min', src ->> 'current_delay_estimate_min'])]
    || [value IS NULL OR try_cast(value AS TIMESTAMP) IS NOT NULL FOR value IN
        [src ->> if(feed = 'flight_status_events', 'event_ts', 'alert_ts')]])
