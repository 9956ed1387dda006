SELECT period AS play_date, * EXCLUDE (period) FROM {{song_chart day}}
