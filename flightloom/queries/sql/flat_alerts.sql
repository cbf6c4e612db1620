-- Raw alerts under their flat column names.
FROM disruption_alerts
SELECT * RENAME (sla_threshold_min AS sla_threshold, current_delay_estimate_min AS delay_estimate)
