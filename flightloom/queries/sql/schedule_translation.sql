WITH described AS (
    SELECT flight_id, flight_number, origin_airport, destination_airport,
           format('Flight {} from {} to {}. Departure: {}, Arrival: {}',
                  flight_number, origin_airport, destination_airport,
                  strftime(scheduled_departure_ts, '%Y-%m-%d %H:%M:%S'),
                  strftime(scheduled_arrival_ts, '%Y-%m-%d %H:%M:%S')) AS source_text
    FROM {{clean_flights}}
), pieces AS (
    SELECT source_text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT source_text,
                 regexp_extract_all(source_text, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS parts
          FROM described)
), translated AS (
    SELECT source_text,
           string_agg(coalesce(if(regexp_matches(piece, '^\p{Lu}'),
                                  upper(replacement[1]) || replacement[2:], replacement),
                               piece),
                      '' ORDER BY place) AS french_translation
    FROM pieces LEFT JOIN (FROM translation_glossary WHERE from_lang = 'en' AND to_lang = 'fr')
         ON term = lower(piece)
    GROUP BY ALL
)
FROM described
LEFT JOIN translated USING (source_text)
