FROM turnaround_logs
SELECT COLUMNS('_id$'), upper(airport_code) AS airport_code, COLUMNS('_ts$'),
       upper(COLUMNS('.*_flag$')) AS '\0', readiness_status
WHERE COLUMNS('_id$') IS NOT NULL AND turnaround_start_ts < turnaround_end_ts
  AND readiness_status IN ('READY', 'AT_RISK')
