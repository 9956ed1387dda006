SELECT * FROM {{accepted_subscriptions}} AS whole_row
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY created_at DESC, whole_row) = 1
