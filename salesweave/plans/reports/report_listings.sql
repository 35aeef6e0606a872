-- needs: monthly_revenue, category_performance, region_performance, company_comparison
-- needs: payment_mode_summary
SELECT 'monthly-revenue' AS report, row_number() OVER (ORDER BY month) AS position, month AS label,
       total_orders, NULL::BIGINT AS total_units_sold, total_revenue_inr, avg_order_value_inr,
       NULL::DECIMAL(18, 1) AS pct_of_total_revenue
FROM monthly_revenue
UNION ALL
SELECT 'category-performance', row_number() OVER (ORDER BY total_revenue_inr DESC, category), category,
       num_orders, total_units_sold, total_revenue_inr, avg_order_value_inr, NULL
FROM category_performance
UNION ALL
SELECT 'region-performance', row_number() OVER (ORDER BY total_revenue_inr DESC, region), region,
       total_orders, NULL, total_revenue_inr, NULL, NULL
FROM region_performance
UNION ALL
SELECT 'company-comparison', row_number() OVER (ORDER BY source_company), source_company,
       total_orders, total_units_sold, total_revenue_inr, avg_order_value_inr, NULL
FROM company_comparison
UNION ALL
SELECT 'payment-modes', row_number() OVER (ORDER BY total_revenue_inr DESC, payment_mode), payment_mode,
       total_orders, NULL, total_revenue_inr, NULL, pct_of_total_revenue
FROM payment_mode_summary
