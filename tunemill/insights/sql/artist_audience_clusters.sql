WITH RECURSIVE
    memberships AS (SELECT artist_id AS set_id, user_id AS member FROM {{silver_follows}}),
    links AS MATERIALIZED (SELECT a, b FROM {{set_overlaps}} WHERE shared >= 2 AND 100 * shared >= 15 * either),
    reached (artist_id, origin) AS (
        SELECT set_id, set_id FROM memberships
        UNION SELECT b, origin FROM reached JOIN links ON a = artist_id WHERE origin < b
    )
SELECT artist_id, followers, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT artist_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN (SELECT set_id AS artist_id, count(*) AS followers FROM memberships GROUP BY ALL) USING (artist_id)
