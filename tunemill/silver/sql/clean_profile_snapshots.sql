SELECT * FROM (
    SELECT * FROM {{accepted_user_profiles}} AS whole_row
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, profile_id ORDER BY updated_at DESC, whole_row) = 1
)
QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY profile_id) = 1
