SELECT file_name, feed, arrived_ts,
       first_value(file_name) OVER (
           PARTITION BY feed, content ORDER BY arrived_ts, file_name) AS copy_of
FROM (FROM staged_csv_files UNION ALL FROM staged_json_files)
QUALIFY file_name != copy_of
