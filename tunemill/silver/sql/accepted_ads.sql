SELECT
    ad_id, {{trimmed title}} AS title, {{trimmed sponsor}} AS sponsor,
    coalesce(is_active, true) AS is_active, start_date, end_date,
    coalesce({{utc created_at}}, {{run_time}}) AS created_at
FROM ads
WHERE ad_id > 0 AND {{trimmed title}} <> ''
