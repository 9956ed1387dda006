SELECT * FROM {{accepted_albums}} AS whole_row
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY updated_at DESC, whole_row) = 1
