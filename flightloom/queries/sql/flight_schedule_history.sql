-- The clean flights are worked out anew for every arrival that names their id. To keep those states
-- apart, the number of the state stands in for the id while versions are ranked.
WITH versions AS MATERIALIZED (
    SELECT *, TIMESTAMP '-infinity' AS arrived_ts FROM flights_scheduled
    UNION ALL
    SELECT delivered.* EXCLUDE (file_name), arrived_ts
    FROM {{delivered_flights}} AS delivered JOIN staged_csv_files USING (file_name)
), moments AS MATERIALIZED (
    SELECT flight_id AS id, arrived_ts AS since, (row_number() OVER ())::VARCHAR AS state
    FROM (SELECT DISTINCT flight_id, arrived_ts FROM versions)
), states AS (
    WITH flights_scheduled AS (
        SELECT state AS flight_id, versions.* EXCLUDE (flight_id, arrived_ts)
        FROM moments JOIN versions ON flight_id = id AND arrived_ts <= since)
    SELECT id, since, upper(trim(id, ' ')) AS flight_id, best.* EXCLUDE (raw_flight_id, flight_id)
    FROM {{current_flights}} AS best JOIN moments ON state = raw_flight_id
), changes AS (
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (since))) AS contents FROM states)
    QUALIFY contents IS DISTINCT FROM lag(contents) OVER (PARTITION BY id ORDER BY since)
)
SELECT id AS raw_flight_id, (row_number() OVER in_order)::INTEGER AS version,
       nullif(since, TIMESTAMP '-infinity') AS valid_from, lead(since) OVER in_order AS valid_to,
       * EXCLUDE (id, since, contents)
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY since)
