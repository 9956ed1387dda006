SELECT {{json_integer song_id}} AS song_id, {{json_integer genre_id}} AS genre_id
FROM {{landed_records}}
WHERE source_table = 'song_genres' AND song_id > 0 AND genre_id > 0
