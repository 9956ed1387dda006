WITH months AS {{revenue_per_currency date_trunc('month', paid_at)::DATE}}
SELECT
    months.grouped_by AS month_start, months.* EXCLUDE (grouped_by, exact_revenue),
    earlier.revenue AS prior_revenue,
    (months.exact_revenue - earlier.exact_revenue)::DOUBLE * 100 / nullif(earlier.revenue, 0) AS growth_pct
FROM months
LEFT JOIN months AS earlier
    ON earlier.currency = months.currency AND earlier.grouped_by = months.grouped_by - INTERVAL 1 MONTH
