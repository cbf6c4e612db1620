SELECT upper(trim(impacted_airport, ' ')) AS impacted_airport,
       upper(trim(alert_type, ' ')) AS alert_type,
       count(*) AS alerts, count(excess) AS measured, count(*) FILTER (excess > 0) AS breaches,
       coalesce(sum(excess) FILTER (excess > 0), 0)::BIGINT AS excess_minutes
FROM (SELECT *, delay_estimate - sla_threshold AS excess FROM {{clean_alerts}})
GROUP BY 1, 2
