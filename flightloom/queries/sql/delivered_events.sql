-- The typed rows that delivered event files load.
WITH typed AS (
    SELECT unnest(json_transform(src, '{
        "event_id": "VARCHAR", "flight_id": "VARCHAR", "event_ts": "TIMESTAMP",
        "event_type": "VARCHAR", "status_code": "VARCHAR", "delay_reason": "VARCHAR",
        "delay_minutes": "DECIMAL(38, 6)", "airport_code": "VARCHAR",
        "ops_context": {"gate": "VARCHAR", "terminal": "VARCHAR", "source_system": "VARCHAR"},
        "tags": ["VARCHAR"]}'))
    FROM {{readable_documents}} WHERE feed = 'flight_status_events'
)
SELECT * REPLACE (round(delay_minutes)::BIGINT AS delay_minutes) FROM typed
