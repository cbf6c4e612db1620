WITH verdicts (feed, broken) AS (
    SELECT 'aircraft', MAP {
        'missing_aircraft_id': aircraft_id IS NULL,
        'missing_maintenance_status': maintenance_status IS NULL,
        'too_new': manufacture_year >= 2026} FROM {{rejected_aircraft}}
    UNION ALL
    SELECT 'flights', MAP {
        'missing_flight_id': flight_id IS NULL,
        'missing_aircraft_id': aircraft_id IS NULL,
        'time_order': scheduled_departure_ts >= scheduled_arrival_ts,
        'superseded': flight_id IS NOT NULL AND place > 1} FROM {{ranked_flights}}
    UNION ALL
    SELECT 'crew', MAP {
        'missing_assignment_id': assignment_id IS NULL,
        'missing_flight_id': flight_id IS NULL,
        'missing_crew_role': crew_role IS NULL,
        'time_order': duty_start_ts >= duty_end_ts} FROM {{rejected_crew}}
    UNION ALL
    SELECT 'gates', MAP {
        'missing_gate_allocation_id': gate_allocation_id IS NULL,
        'missing_flight_id': flight_id IS NULL,
        'bad_prefix': flight_id NOT LIKE 'FL%',
        'bad_status': allocation_status NOT IN ('ALLOCATED', 'CHANGED')} FROM {{rejected_gates}}
    UNION ALL
    SELECT 'turnarounds', MAP {
        'missing_turnaround_id': turnaround_id IS NULL,
        'missing_flight_id': flight_id IS NULL,
        'time_order': turnaround_start_ts >= turnaround_end_ts,
        'bad_status': readiness_status NOT IN ('READY', 'AT_RISK')} FROM {{rejected_turnarounds}}
    UNION ALL
    SELECT 'maintenance', MAP {
        'missing_maintenance_event_id': maintenance_event_id IS NULL,
        'missing_aircraft_id': aircraft_id IS NULL} FROM {{rejected_maintenance}}
    UNION ALL
    SELECT 'events', MAP {
        'missing_event_id': event_id IS NULL,
        'missing_flight_id': flight_id IS NULL,
        'bad_status': status_code = 'UNKNOWN_STATUS'} FROM {{rejected_events}}
    UNION ALL
    SELECT 'alerts', MAP {
        'missing_alert_id': alert_id IS NULL,
        'missing_flight_id': flight_id IS NULL,
        'missing_impacted_airport': impacted_airport IS NULL} FROM {{rejected_alerts}}
)
SELECT feed, rule.key AS reason, count(*) AS rejected_rows
FROM (SELECT feed, unnest(map_entries(broken)) AS rule FROM verdicts)
WHERE rule.value
GROUP BY ALL
