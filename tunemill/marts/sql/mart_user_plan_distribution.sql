SELECT plan, count(*) AS user_count, 100 * count(*) / sum(count(*)) OVER () AS user_pct
FROM {{user_versions}}
WHERE is_current
GROUP BY plan
