WITH
    plays AS {{silver_play_history}},
    liked AS {{silver_likes}},
    shown AS {{silver_ad_impressions}},
    mentions (fact_table, dimension, missing_id, event_time) AS (
        SELECT 'fact_plays', 'user', user_id, played_at FROM plays
        UNION ALL SELECT 'fact_plays', 'song', song_id, played_at FROM plays
        UNION ALL SELECT 'fact_plays', 'artist', artist_id, played_at FROM plays
        UNION ALL SELECT 'fact_payments', 'user', user_id, paid_at FROM {{silver_payments}}
        UNION ALL SELECT 'fact_likes', 'user', user_id, liked_at FROM liked
        UNION ALL SELECT 'fact_likes', 'song', song_id, liked_at FROM liked
        UNION ALL SELECT 'fact_ad_impressions', 'user', user_id, shown_at FROM shown
        UNION ALL SELECT 'fact_ad_impressions', 'ad', ad_id, shown_at FROM shown
    ),
    members (dimension, missing_id) AS (
        SELECT 'user', user_id FROM {{user_versions}}
        UNION ALL SELECT 'song', song_id FROM {{song_members}}
        UNION ALL SELECT 'artist', artist_id FROM {{artist_members}}
        UNION ALL SELECT 'ad', ad_id FROM {{ad_members}}
    )
SELECT
    fact_table, dimension, missing_id,
    count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM mentions ANTI JOIN members USING (dimension, missing_id)
GROUP BY ALL
