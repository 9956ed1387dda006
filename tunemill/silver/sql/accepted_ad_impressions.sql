SELECT impression_id, ad_id, user_id, {{utc shown_at}} AS shown_at, coalesce(is_clicked, false) AS is_clicked
FROM ad_impressions
WHERE impression_id > 0 AND ad_id > 0 AND user_id > 0 AND shown_at IS NOT NULL
