SELECT coalesce(sum(total - ready), 0)::BIGINT AS breaches
FROM {{turnaround_efficiency}}
