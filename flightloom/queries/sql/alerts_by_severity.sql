SELECT severity, count(*) AS cnt
FROM {{clean_alerts}}
GROUP BY ALL
