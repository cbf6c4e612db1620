SELECT airport_code, count(*) AS total, count(*) FILTER (readiness_status = 'READY') AS ready
FROM {{clean_turnarounds}}
GROUP BY ALL
