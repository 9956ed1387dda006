SELECT grouped_by AS revenue_date, currency, revenue, payment_count, payers
FROM {{revenue_per_currency paid_at::DATE}}
