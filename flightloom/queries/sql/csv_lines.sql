-- The data lines of all delivered CSV files, split into fields.
SELECT file_name, feed, arrived_ts, line_number,
       [nullif(f, '') FOR f IN string_split(line, ',')] AS fields
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
      FROM (SELECT * EXCLUDE (content), regexp_split_to_array(content, '\r?\n') AS lines
            FROM staged_csv_files))
WHERE line_number > 1 AND line <> ''
