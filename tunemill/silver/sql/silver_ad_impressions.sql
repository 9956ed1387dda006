SELECT * FROM {{accepted_ad_impressions}}
QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY shown_at, ad_id, user_id, is_clicked) = 1
