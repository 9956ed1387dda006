SELECT user_id, segment, country
FROM {{mart_user_segmentation}}
LEFT JOIN {{silver_user_profiles}} USING (user_id)
