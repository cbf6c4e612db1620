SELECT *,
       floor(10000 * (total_flights - delayed_flights) / total_flights + 0.5) / 100
           AS on_time_percentage
FROM (SELECT count(*) AS total_flights,
             sum((delay_minutes > 15)::INTEGER)::BIGINT AS delayed_flights
      FROM {{disruptions}})
