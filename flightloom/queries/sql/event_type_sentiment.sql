WITH described AS (
    SELECT event_type, 'Delay caused by ' || event_type AS source_text FROM {{disruptions}}
)
SELECT event_type, sentiment
FROM described
LEFT JOIN {{text_sentiments}} USING (source_text)
