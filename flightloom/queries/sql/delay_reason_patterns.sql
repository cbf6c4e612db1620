SELECT origin_airport,
       (row_number() OVER (PARTITION BY origin_airport
                           ORDER BY delayed_flights DESC, reason))::INTEGER AS reason_rank,
       reason AS delay_reason, delayed_flights
FROM (SELECT origin_airport, trim(delay_reason, ' ') AS reason,
             count(DISTINCT flight_id) AS delayed_flights
      FROM {{disruptions}} WHERE delay_minutes > 15 AND reason <> '' GROUP BY ALL)
QUALIFY reason_rank <= 3
