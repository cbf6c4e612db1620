-- The elements of every delivered file that is one well-formed JSON array.
SELECT file_name, feed, generate_subscripts(elements, 1) AS position, unnest(elements) AS src
FROM (SELECT file_name, feed,
             json_extract(if(json_valid(content), content, '[]'), '$[*]') AS elements
      FROM staged_json_files)
