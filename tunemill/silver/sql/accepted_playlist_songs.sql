SELECT
    {{json_integer id}} AS id, {{json_integer playlist_id}} AS playlist_id,
    {{json_integer song_id}} AS song_id, {{json_integer position}} AS position,
    coalesce({{json_time added_at}}, {{run_time}}) AS added_at, file_path, record_no
FROM {{landed_records}}
WHERE source_table = 'playlist_songs' AND playlist_id > 0 AND song_id > 0 AND position IS NOT NULL
