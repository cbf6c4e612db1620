-- Sweeps over starts and ends, adding up the stretches in which any duty is open.
WITH marks AS (
    SELECT crew_id, date_trunc('month', duty_start_ts)::DATE AS month, flight_id,
           unnest([duty_start_ts, duty_end_ts]) AS moment, unnest([1, -1]) AS step
    FROM {{clean_crew}} WHERE crew_id IS NOT NULL
), stretches AS (
    SELECT *, sum(step) OVER in_time AS open_duties,
           epoch_us(lead(moment) OVER in_time) - epoch_us(moment) AS micros
    FROM marks WINDOW in_time AS (PARTITION BY crew_id, month ORDER BY moment)
)
SELECT crew_id, month, count(DISTINCT flight_id) AS flights,
       sum(micros) FILTER (open_duties > 0) / 3600000000 AS duty_hours
FROM stretches
GROUP BY ALL
