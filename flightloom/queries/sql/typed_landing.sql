WITH cells AS (
    SELECT *, len(fields) = field_count AS is_complete, fields[place] AS written
    FROM {{csv_lines}} JOIN {{csv_columns}} USING (feed)
)
SELECT DISTINCT file_name, line_number, if(is_complete, column_name, NULL) AS column_name,
       CASE WHEN NOT is_complete THEN 'FIELD_COUNT'
            WHEN column_type = 'TIMESTAMP'
                 AND strftime(try_strptime(written, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     IS DISTINCT FROM written THEN 'BAD_TIMESTAMP'
            WHEN column_type = 'INTEGER' AND NOT regexp_full_match(written, '-?[0-9]+')
                THEN 'BAD_NUMBER'
            WHEN length(if(column_type = 'INTEGER', ltrim(written, '-'), written)) > width
                THEN 'TOO_WIDE'
       END AS fault,
       if(is_complete, written, NULL) AS value
FROM cells
WHERE fault IS NOT NULL
