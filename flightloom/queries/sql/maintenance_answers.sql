WITH described AS (
    SELECT maintenance_event_id, aircraft_id, status, issue_category,
           format('Aircraft {} status: {}. Issue category: {}',
                  aircraft_id, status, coalesce(issue_category, 'UNKNOWN')) AS source_text
    FROM {{clean_maintenance}}
), sentences AS (
    SELECT source_text, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT source_text,
                 string_split(regexp_replace(source_text, '([.!?])[\s\v]+', '\1' || chr(1), 'g'),
                              chr(1)) AS parts
          FROM described)
), answers AS (
    SELECT source_text, trim(string_split(sentence, ':')[-1], ' ') AS ai_answer,
           len(list_intersect(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+'),
                              ['issue', 'category'])) AS hits
    FROM sentences WHERE hits > 0
    QUALIFY row_number() OVER (PARTITION BY source_text ORDER BY hits DESC, place) = 1
)
SELECT described.*, ai_answer
FROM described
LEFT JOIN answers USING (source_text)
