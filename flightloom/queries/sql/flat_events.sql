-- Raw events, one row per tag.
SELECT * EXCLUDE (ops_context, tags), ops_context.*, unnest(tags) AS tags
FROM flight_status_events
