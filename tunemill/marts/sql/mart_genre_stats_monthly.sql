SELECT period AS month_start, * EXCLUDE (period) FROM {{genre_stats month}}
