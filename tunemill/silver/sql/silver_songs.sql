SELECT * FROM {{accepted_songs}} AS whole_row
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC, whole_row) = 1
