FROM maintenance_clearances
SELECT * REPLACE (
    upper(status) AS status, upper(issue_category) AS issue_category,
    upper(station_code) AS station_code)
WHERE COLUMNS('_id$') IS NOT NULL
