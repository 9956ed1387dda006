SELECT * FROM {{accepted_ads}} AS whole_row
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY created_at DESC, whole_row) = 1
