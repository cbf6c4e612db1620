WITH described AS (
    SELECT event_id, flight_id, event_type, delay_reason, delay_minutes,
           format('Flight {} delay reason: {}. Delay minutes: {}',
                  flight_id, delay_reason, delay_minutes) AS source_text
    FROM {{clean_events}} WHERE delay_reason IS NOT NULL
)
SELECT described.*, sentiment AS sentiment_score
FROM described
LEFT JOIN {{text_sentiments}} USING (source_text)
