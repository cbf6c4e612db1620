FROM {{flat_events}}
UNION ALL FROM {{load_event_files}}
