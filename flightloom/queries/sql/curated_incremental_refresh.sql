SELECT relation, earlier.row_count AS rows_before, later.row_count AS rows_after
FROM {{curated_build}} AS earlier
JOIN {{warehouse_build}} AS later USING (relation)
