WITH entries AS (SELECT * FROM {{silver_playlist_songs}} SEMI JOIN {{silver_playlists}} USING (playlist_id))
SELECT
    song.song_id,
    row_number() OVER (PARTITION BY song.song_id ORDER BY count(*) DESC, other.song_id)::INT AS related_rank,
    other.song_id AS related_song_id, count(*) AS shared_playlists
FROM entries AS song
JOIN entries AS other ON other.playlist_id = song.playlist_id AND other.song_id <> song.song_id
GROUP BY song.song_id, other.song_id
HAVING count(*) >= 2
QUALIFY related_rank <= 10
