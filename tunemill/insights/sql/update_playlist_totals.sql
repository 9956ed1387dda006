SELECT
    playlist_id, count(song_id) AS total_songs, coalesce(sum(duration), 0)::BIGINT AS total_duration,
    count(song_id) <> playlist.total_songs OR coalesce(sum(duration), 0) <> playlist.total_duration AS changed
FROM {{silver_playlists}} AS playlist
LEFT JOIN {{silver_playlist_songs}} USING (playlist_id)
LEFT JOIN {{silver_songs}} USING (song_id)
GROUP BY playlist_id, playlist.total_songs, playlist.total_duration
