SELECT
    table_name, CASE WHEN offered IS NULL THEN 'dimension' ELSE 'fact' END AS kind,
    row_count AS rows_loaded, coalesce(offered - row_count, 0) AS rows_dropped,
    0::BIGINT AS rows_added_on_rerun
FROM {{warehouse_sizes}}
