SELECT
    profile_id, user_id, {{trimmed avatar_url}} AS avatar_url, {{trimmed bio}} AS bio,
    {{title_case country}} AS country, date_of_birth, {{title_case gender}} AS gender,
    coalesce({{utc created_at}}, {{run_time}}) AS created_at, {{utc updated_at}} AS updated_at,
    snapshot_date
FROM user_profiles
WHERE profile_id > 0 AND user_id > 0
