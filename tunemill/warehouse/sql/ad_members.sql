-- The ad dimension after two loads, without its surrogate key.
SELECT ad_id, title, sponsor, load_no
FROM (
    (
        WITH ads AS (SELECT * FROM main.ads WHERE created_at < {{previous_run_time}})
        SELECT *, 1 AS load_no FROM {{silver_ads}}
    )
    UNION ALL SELECT *, 2 FROM {{silver_ads}}
)
QUALIFY load_no = min(load_no) OVER (PARTITION BY ad_id)
