WITH months AS (
    SELECT date_trunc('month', played_at)::DATE AS month_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM {{silver_play_history}}
    GROUP BY ALL
)
SELECT
    months.*, earlier.plays AS plays_prior_year, earlier.listeners AS listeners_prior_year,
    100 * (months.plays - earlier.plays) / earlier.plays AS growth_pct
FROM months
LEFT JOIN months AS earlier ON earlier.month_start = months.month_start - INTERVAL 12 MONTH
