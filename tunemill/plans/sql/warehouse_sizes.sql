-- The rows of each warehouse table and, for a fact, of its silver table.
SELECT 'dim_genre' AS table_name, count(*) AS row_count, NULL AS offered FROM {{genre_members}}
UNION ALL SELECT 'dim_artist', count(*), NULL FROM {{artist_members}}
UNION ALL SELECT 'dim_ad', count(*), NULL FROM {{ad_members}}
UNION ALL SELECT 'dim_song', count(*), NULL FROM {{song_members}}
UNION ALL SELECT 'dim_user', count(*), NULL FROM {{user_versions}}
UNION ALL SELECT 'dim_date', count(*), NULL FROM {{dim_date}}
UNION ALL SELECT 'fact_plays', count(*), (SELECT count(*) FROM {{silver_play_history}}) FROM {{play_facts}}
UNION ALL SELECT 'fact_payments', count(*), (SELECT count(*) FROM {{silver_payments}}) FROM {{payment_facts}}
UNION ALL SELECT 'fact_likes', count(*), (SELECT count(*) FROM {{silver_likes}}) FROM {{like_facts}}
UNION ALL SELECT 'fact_ad_impressions', count(*), (SELECT count(*) FROM {{silver_ad_impressions}}) FROM {{impression_facts}}
