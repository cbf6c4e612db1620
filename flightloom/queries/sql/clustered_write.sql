SELECT 'fact_disruption_event' AS relation, flight_id AS cluster_value, count(*) AS row_count
FROM {{disruptions}}
GROUP BY ALL
UNION ALL
SELECT 'fact_flight_operation', flight_date::VARCHAR, total_flights
FROM {{kpi_flight_trend}}
