-- Successful payments, grouped by currency and one more value.
SELECT
    :value AS grouped_by, currency, sum(amount::DECIMAL(18, 2)) AS exact_revenue,
    exact_revenue::DOUBLE AS revenue, count(*) AS payment_count, count(DISTINCT user_id) AS payers
FROM {{silver_payments}}
WHERE status = 'success'
GROUP BY 1, 2
