-- The sentiment of each distinct source_text of a relation called described.
SELECT source_text, coalesce(sum(weight) / (5 * count(weight)), 0) AS sentiment
FROM (SELECT source_text, unnest(regexp_extract_all(source_text, '[\p{L}\p{N}]+')) AS word
      FROM (SELECT DISTINCT source_text FROM described))
LEFT JOIN sentiment_lexicon ON term = lower(word)
GROUP BY ALL
