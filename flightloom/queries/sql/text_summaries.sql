-- The summary of each distinct source_text of a relation called described.
WITH texts AS (
    SELECT DISTINCT source_text FROM described WHERE source_text IS NOT NULL
), sentences AS (
    SELECT source_text, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
    FROM (SELECT source_text,
                 string_split(regexp_replace(source_text, '([.!?])[\s\v]+', '\1' || chr(1), 'g'),
                              chr(1)) AS parts
          FROM texts)
), terms AS (
    SELECT DISTINCT source_text, place, lower(word) AS term
    FROM (SELECT *, unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+')) AS word FROM sentences)
    WHERE NOT regexp_matches(word, '\p{N}')
), weights AS (
    SELECT term, (SELECT count(*) FROM texts) - count(DISTINCT source_text) AS weight
    FROM terms GROUP BY term
), best AS (
    SELECT source_text, place, sentence
    FROM sentences LEFT JOIN terms USING (source_text, place) LEFT JOIN weights USING (term)
    GROUP BY source_text, place, sentence
    QUALIFY row_number() OVER (PARTITION BY source_text
                               ORDER BY coalesce(sum(weight), 0) DESC, place) <= 3
)
SELECT source_text, string_agg(sentence, ' ' ORDER BY place) AS summary
FROM best
GROUP BY ALL
