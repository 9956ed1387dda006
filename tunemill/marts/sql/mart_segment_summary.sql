SELECT
    segment, count(*) AS user_count, sum(plays)::BIGINT AS total_plays, avg(plays::DOUBLE) AS avg_plays,
    avg(recency_days::DOUBLE) AS avg_recency_days, 100 * count(*) / sum(count(*)) OVER () AS user_pct
FROM {{mart_user_segmentation}}
GROUP BY segment
