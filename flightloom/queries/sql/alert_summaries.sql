WITH described AS (
    SELECT alert_id, flight_id, alert_type, severity, delay_estimate,
           format('Alert ID: {}. Flight: {} ({}). Route: {} to {}. Type: {}, Severity: {}. '
                  || 'Delay: {} minutes. Impacted Airport: {}. Recommendation: {}.',
                  alert_id, flight_number, flight_id, origin_airport, destination_airport,
                  alert_type, severity, delay_estimate, impacted_airport,
                  coalesce(recommendation, 'NONE')) AS source_text
    FROM {{clean_alerts}} JOIN {{clean_flights}} USING (flight_id)
)
SELECT described.*, summary AS ai_summary
FROM described
LEFT JOIN {{text_summaries}} USING (source_text)
