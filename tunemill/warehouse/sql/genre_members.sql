-- The genre dimension after two loads, without its surrogate key.
SELECT genre_id, name, load_no
FROM (
    (
        WITH genres AS (SELECT * FROM main.genres WHERE created_at < {{previous_run_time}})
        SELECT *, 1 AS load_no FROM {{silver_genres}}
    )
    UNION ALL SELECT *, 2 FROM {{silver_genres}}
)
QUALIFY load_no = min(load_no) OVER (PARTITION BY genre_id)
