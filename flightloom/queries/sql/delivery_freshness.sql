WITH records AS (
    SELECT file_name, try_cast(fields[CASE feed WHEN 'turnaround_logs' THEN 5
                                                WHEN 'gate_allocations' THEN 7
                                                ELSE 3 END] AS TIMESTAMP) AS happened
    FROM {{good_csv_lines}}
    WHERE feed IN ('turnaround_logs', 'gate_allocations', 'maintenance_clearances')
    UNION ALL
    SELECT file_name,
           try_cast(src ->> if(feed = 'disruption_alerts', 'alert_ts', 'event_ts') AS TIMESTAMP)
    FROM {{readable_documents}}
    WHERE feed IN ('flight_status_events', 'disruption_alerts')
), lags AS (
    SELECT feed, arrived_ts::DATE AS arrival_date,
           floor((epoch_us(arrived_ts) - epoch_us(happened)) * 0.000001)::BIGINT AS lag
    FROM records
    JOIN (FROM staged_csv_files UNION ALL FROM staged_json_files) USING (file_name)
)
SELECT feed, arrival_date, count(*) AS records, count(lag) AS timed_records,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM lags
GROUP BY feed, arrival_date
