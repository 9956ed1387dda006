-- The song dimension after two loads, without its surrogate key.
SELECT *
FROM (
    (
        WITH
            songs AS (SELECT * FROM main.songs WHERE updated_at < {{previous_run_time}}),
            artists AS (SELECT * FROM main.artists WHERE updated_at < {{previous_run_time}}),
            albums AS (SELECT * FROM main.albums WHERE updated_at < {{previous_run_time}}),
            genres AS (SELECT * FROM main.genres WHERE created_at < {{previous_run_time}})
        SELECT *, 1 AS load_no FROM {{named_songs}}
    )
    UNION ALL SELECT *, 2 FROM {{named_songs}}
)
QUALIFY load_no = min(load_no) OVER (PARTITION BY song_id)
