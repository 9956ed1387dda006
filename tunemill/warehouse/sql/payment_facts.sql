-- The payment facts, without surrogate keys.
SELECT payment_id, user_id, {{date_key paid_at}} AS date_key, amount, currency, plan, duration_days, status, paid_at
FROM {{silver_payments}}
WHERE user_id IN (SELECT user_id FROM {{user_versions}})
