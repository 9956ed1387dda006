SELECT user_id, CASE plan WHEN 'free' THEN 'ads' ELSE 'billing' END AS audience, md5(email) AS email_md5
FROM {{silver_users}}
WHERE role = 'user' AND is_active AND plan IN ('free', 'premium')
