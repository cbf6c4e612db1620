SELECT origin_airport, destination_airport, count(*) AS disruptions
FROM {{disruptions}}
GROUP BY ALL
HAVING disruptions > 2
