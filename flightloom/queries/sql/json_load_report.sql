SELECT file_name, files.feed,
       if(json_valid(content) AND regexp_matches(content, '^\s*\['), 'LOADED', 'FAILED') AS status,
       coalesce(parsed, 0) AS rows_parsed, rows_parsed - coalesce(readable, 0) AS bad_rows,
       coalesce(readable, 0) AS rows_loaded
FROM staged_json_files AS files
LEFT JOIN (SELECT file_name, count(*) AS parsed
           FROM {{json_documents}} GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS readable
           FROM {{readable_documents}} GROUP BY ALL) USING (file_name)
