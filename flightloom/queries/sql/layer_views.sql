SELECT airport_code,
       (SELECT count(*) FROM flights_scheduled
        WHERE origin_airport IS NOT DISTINCT FROM airport.airport_code) AS raw_departures,
       (SELECT count(*) FROM {{clean_flights}}
        WHERE origin_airport IS NOT DISTINCT FROM airport.airport_code) AS clean_departures,
       (SELECT count(*) FROM {{disruptions}}
        WHERE origin_airport IS NOT DISTINCT FROM airport.airport_code
            AND delay_minutes > 15) AS delayed_flights
FROM {{dim_airport}} AS airport
