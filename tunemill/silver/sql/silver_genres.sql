SELECT * FROM (
    SELECT * FROM {{accepted_genres}} AS whole_row
    QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY created_at, whole_row) = 1
)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY created_at, genre_id) = 1
