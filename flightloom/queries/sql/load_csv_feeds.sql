WITH counted AS (
    SELECT file_name, files.feed, count(line_number) AS rows_parsed,
           count(line_number)
               FILTER (is_faulty OR files.feed NOT IN (SELECT feed FROM {{csv_columns}}))
               AS bad_rows
    FROM staged_csv_files AS files
    LEFT JOIN {{csv_lines}} USING (file_name)
    LEFT JOIN (SELECT DISTINCT file_name, line_number, true AS is_faulty FROM {{typed_landing}})
         USING (file_name, line_number)
    GROUP BY ALL
)
SELECT file_name, feed, if(bad_rows = 0, 'LOADED', 'FAILED') AS status, rows_parsed, bad_rows,
       if(bad_rows = 0, rows_parsed, 0) AS rows_loaded
FROM counted
