-- The stopped run finished the catalog and had just started on ad_impressions.
SELECT
    CASE category WHEN 'catalog' THEN 1 ELSE 2 END AS run_id, table_name, status, rows_in, rows_out,
    rows_error, CASE category WHEN 'catalog' THEN 'running' ELSE 'success' END AS run_status
FROM {{run_bronze_to_silver}}
UNION ALL SELECT 1, 'ad_impressions', 'running', NULL, NULL, NULL, 'running'
