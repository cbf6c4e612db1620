FROM turnaround_logs
WHERE turnaround_id || flight_id IS NULL OR turnaround_start_ts >= turnaround_end_ts
   OR readiness_status NOT IN ('READY', 'AT_RISK')
