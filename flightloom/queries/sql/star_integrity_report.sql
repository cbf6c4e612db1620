SELECT *, repeated_flights + orphan_rows = 0 AS passed
FROM (SELECT *, (SELECT count(*) FROM {{grain_check}}) AS repeated_flights,
             (SELECT count(*) FROM {{orphan_check}}) AS orphan_rows
      FROM {{fact_counts}})
