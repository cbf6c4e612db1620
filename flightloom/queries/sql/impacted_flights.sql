SELECT impacted_flights
FROM {{dashboard_refresh}}
