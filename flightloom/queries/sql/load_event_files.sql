WITH flight_status_events AS {{delivered_events}}
FROM {{flat_events}}
