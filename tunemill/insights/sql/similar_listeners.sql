WITH memberships AS (
    SELECT * FROM (SELECT DISTINCT user_id AS set_id, song_id AS member FROM {{silver_play_history}})
    QUALIFY count(*) OVER (PARTITION BY set_id) >= 10
)
SELECT a AS user_a, b AS user_b, shared AS shared_songs, shared / either AS similarity
FROM {{set_overlaps}}
WHERE a < b AND 10 * shared >= 3 * either
