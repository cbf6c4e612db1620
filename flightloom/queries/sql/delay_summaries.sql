WITH described AS (
    SELECT flight_id,
           format('Flight delay of {} minutes due to {}', delay_minutes, event_type) AS source_text
    FROM {{disruptions}}
)
SELECT flight_id, summary
FROM described
LEFT JOIN {{text_summaries}} USING (source_text)
