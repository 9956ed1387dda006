SELECT
    song_id, song.title, artist.name AS artist_name, album.title AS album_title,
    genre.name AS genre_name, duration, mood, language, song.release_date, song.is_active
FROM {{silver_songs}} AS song
LEFT JOIN {{silver_artists}} AS artist ON artist.artist_id = song.artist_id
LEFT JOIN {{silver_albums}} AS album ON album.album_id = song.album_id
LEFT JOIN {{silver_genres}} AS genre ON genre.genre_id = song.genre_id
