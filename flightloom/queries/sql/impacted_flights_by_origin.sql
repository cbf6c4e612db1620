SELECT if(grouping(origin_airport) = 1, 'ALL', 'AIRPORT') AS scope, origin_airport,
       count(*) AS event_rows, count(DISTINCT raw_flight_id) AS impacted_flights
FROM {{disruptions}}
GROUP BY ROLLUP (origin_airport)
