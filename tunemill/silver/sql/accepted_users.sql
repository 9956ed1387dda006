SELECT
    user_id, lower({{trimmed email}}) AS email, {{trimmed display_name}} AS display_name,
    coalesce(lower({{non_blank role}}), 'user') AS role,
    coalesce(lower({{non_blank plan}}), 'free') AS plan,
    coalesce(is_active, true) AS is_active, coalesce({{utc created_at}}, {{run_time}}) AS created_at,
    {{utc updated_at}} AS updated_at, {{utc last_login_at}} AS last_login_at, snapshot_date
FROM users
WHERE user_id > 0 AND {{trimmed email}} <> '' AND {{trimmed display_name}} <> ''
