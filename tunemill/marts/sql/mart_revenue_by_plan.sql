SELECT
    grouped_by AS plan, currency, revenue, payment_count, payers,
    revenue / nullif(sum(exact_revenue) OVER (PARTITION BY currency), 0)::DOUBLE AS revenue_share
FROM {{revenue_per_currency plan}}
