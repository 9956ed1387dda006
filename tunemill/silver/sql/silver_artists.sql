SELECT * FROM {{accepted_artists}} AS whole_row
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC, whole_row) = 1
