SELECT period AS month_start, * EXCLUDE (period) FROM {{song_chart month}}
