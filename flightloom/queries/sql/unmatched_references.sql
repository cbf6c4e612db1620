WITH mentions (feed, id) AS (
    SELECT 'crew', flight_id FROM {{clean_crew}}
    UNION ALL SELECT 'gates', flight_id FROM {{clean_gates}}
    UNION ALL SELECT 'turnarounds', flight_id FROM {{clean_turnarounds}}
    UNION ALL SELECT 'events', flight_id FROM {{clean_events}}
    UNION ALL SELECT 'alerts', flight_id FROM {{clean_alerts}}
    UNION ALL SELECT 'flights', aircraft_id FROM {{clean_flights}}
    UNION ALL SELECT 'maintenance', aircraft_id FROM {{clean_maintenance}}
), known (parent, id) AS (
    SELECT 'flights', flight_id FROM {{clean_flights}}
    UNION SELECT 'aircraft', aircraft_id FROM {{clean_aircraft}}
), links (feed, parent) AS (
    SELECT unnest(['crew', 'gates', 'turnarounds', 'events', 'alerts']), 'flights'
    UNION ALL SELECT unnest(['flights', 'maintenance']), 'aircraft'
)
SELECT feed, links.parent, count(mentions.id) AS clean_rows,
       count(mentions.id) FILTER (exact.id IS NULL) AS unmatched_rows,
       count(tidied.id) FILTER (exact.id IS NULL) AS fixable_rows
FROM links
LEFT JOIN mentions USING (feed)
LEFT JOIN known AS exact ON exact.parent = links.parent AND exact.id = mentions.id
LEFT JOIN known AS tidied
       ON tidied.parent = links.parent AND tidied.id = upper(trim(mentions.id, ' '))
GROUP BY ALL
