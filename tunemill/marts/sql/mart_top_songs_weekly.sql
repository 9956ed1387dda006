SELECT period AS week_start, * EXCLUDE (period) FROM {{song_chart week}}
