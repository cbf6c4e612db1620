-- The typed rows that delivered alert files load.
WITH typed AS (
    SELECT unnest(json_transform(src, '{
        "alert_id": "VARCHAR", "flight_id": "VARCHAR", "alert_ts": "TIMESTAMP",
        "alert_type": "VARCHAR", "severity": "VARCHAR", "impacted_airport": "VARCHAR",
        "sla_threshold_min": "DECIMAL(38, 6)", "current_delay_estimate_min": "DECIMAL(38, 6)",
        "recommendation": "VARCHAR"}'))
    FROM {{readable_documents}} WHERE feed = 'disruption_alerts'
)
SELECT * REPLACE (round(sla_threshold_min)::BIGINT AS sla_threshold_min,
                  round(current_delay_estimate_min)::BIGINT AS current_delay_estimate_min)
FROM typed
