WITH marts (refresh_group, refresh_order, table_name, row_count) AS (
    SELECT 1, 1, * FROM {{size_of mart_top_songs_daily}}
    UNION ALL SELECT 1, 2, * FROM {{size_of mart_top_songs_weekly}}
    UNION ALL SELECT 1, 3, * FROM {{size_of mart_top_songs_monthly}}
    UNION ALL SELECT 2, 4, * FROM {{size_of mart_genre_stats_daily}}
    UNION ALL SELECT 2, 5, * FROM {{size_of mart_genre_stats_monthly}}
    UNION ALL SELECT 3, 6, * FROM {{size_of mart_hourly_heatmap}}
    UNION ALL SELECT 3, 7, * FROM {{size_of mart_artist_stats_monthly}}
    UNION ALL SELECT 3, 8, * FROM {{size_of mart_yoy_comparison}}
    UNION ALL SELECT 3, 9, * FROM {{size_of mart_completion_stats}}
    UNION ALL SELECT 4, 10, * FROM {{size_of mart_dau_wau_mau}}
    UNION ALL SELECT 4, 11, * FROM {{size_of mart_user_plan_distribution}}
    UNION ALL SELECT 4, 12, * FROM {{size_of mart_user_plan_monthly}}
    UNION ALL SELECT 5, 13, * FROM {{size_of mart_user_segmentation}}
    UNION ALL SELECT 5, 14, * FROM {{size_of mart_segment_summary}}
    UNION ALL SELECT 6, 15, * FROM {{size_of mart_avg_session_length}}
    UNION ALL SELECT 6, 16, * FROM {{size_of mart_dau_trend}}
    UNION ALL SELECT 6, 17, * FROM {{size_of mart_user_personal_stats}}
    UNION ALL SELECT 6, 18, * FROM {{size_of mart_user_preferences}}
    UNION ALL SELECT 7, 19, * FROM {{size_of mart_revenue_daily}}
    UNION ALL SELECT 7, 20, * FROM {{size_of mart_revenue_monthly}}
    UNION ALL SELECT 7, 21, * FROM {{size_of mart_revenue_by_plan}}
    UNION ALL SELECT 8, 22, * FROM {{size_of mart_song_recommendations}}
)
SELECT replace(table_name, 'mart_', '') AS view_name, refresh_group, refresh_order, row_count, 'success' AS status
FROM marts
