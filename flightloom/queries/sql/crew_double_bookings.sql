WITH duties AS (FROM {{clean_crew}} WHERE crew_id IS NOT NULL)
SELECT assignment_id, crew_id, flight_id, duty_start_ts, duty_end_ts,
       (SELECT max(duty_end_ts) FROM duties
        WHERE crew_id = duty.crew_id AND duty_start_ts < duty.duty_start_ts) AS busy_until
FROM duties AS duty
WHERE busy_until > duty_start_ts
