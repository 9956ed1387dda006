SELECT
    payment_id, paid.user_id, expected_end,
    coalesce(min(subscription_id) FILTER (end_date = expected_end), min(subscription_id)) AS subscription_id,
    CASE
        WHEN bool_or(end_date = expected_end) THEN 'ok'
        WHEN count(subscription_id) > 0 THEN 'wrong_end'
        ELSE 'missing'
    END AS outcome
FROM (
    SELECT *, paid_at + to_hours(24 * duration_days) AS expected_end
    FROM {{silver_payments}}
    WHERE status = 'success'
) AS paid
LEFT JOIN {{silver_subscriptions}} AS bought
    ON bought.user_id = paid.user_id AND bought.plan = paid.plan AND start_date = paid_at
GROUP BY 1, 2, 3
