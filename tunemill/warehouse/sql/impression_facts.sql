-- The ad impression facts, without surrogate keys.
SELECT
    impression_id, ad_id, user_id, {{date_key shown_at}} AS date_key,
    hour(shown_at)::INT AS hour_of_day, is_clicked, shown_at
FROM {{silver_ad_impressions}}
WHERE user_id IN (SELECT user_id FROM {{user_versions}}) AND ad_id IN (SELECT ad_id FROM {{ad_members}})
