SELECT * FROM (
    SELECT * FROM {{accepted_users}} AS whole_row
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY updated_at DESC, whole_row) = 1
)
QUALIFY row_number() OVER (PARTITION BY snapshot_date, email ORDER BY user_id) = 1
