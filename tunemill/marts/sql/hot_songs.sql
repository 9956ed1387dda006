-- The 500 most played songs of `history` that have a genre.
SELECT song_id, genre_id, count(*) AS song_plays, row_number() OVER (ORDER BY count(*) DESC, song_id) AS hot_rank
FROM history
WHERE genre_id IS NOT NULL
GROUP BY song_id, genre_id
QUALIFY hot_rank <= 500
