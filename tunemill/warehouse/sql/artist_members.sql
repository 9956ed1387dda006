-- The artist dimension after two loads, without its surrogate key.
SELECT artist_id, name, country, is_active, load_no
FROM (
    (
        WITH artists AS (SELECT * FROM main.artists WHERE updated_at < {{previous_run_time}})
        SELECT *, 1 AS load_no FROM {{silver_artists}}
    )
    UNION ALL SELECT *, 2 FROM {{silver_artists}}
)
QUALIFY load_no = min(load_no) OVER (PARTITION BY artist_id)
