SELECT avg_delay
FROM {{dashboard_refresh}}
