SELECT period AS play_date, * EXCLUDE (period) FROM {{genre_stats day}}
