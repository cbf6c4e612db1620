SELECT scheduled_departure_ts::DATE - DATE '2023-12-31' AS date_key, COLUMNS('_ts$'), flight_id,
       aircraft_id
FROM {{operations}}
