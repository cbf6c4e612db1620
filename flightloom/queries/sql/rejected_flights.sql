SELECT * EXCLUDE (valid, place, kept)
FROM {{ranked_flights}}
WHERE place > 1 OR NOT valid
