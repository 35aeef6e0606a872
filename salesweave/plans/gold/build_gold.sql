-- needs: monthly_revenue, category_performance, region_performance, company_comparison
-- needs: payment_mode_summary, top_products
WITH sums (table_name, row_count, orders, revenue) AS (
    SELECT 'monthly_revenue', count(*), sum(total_orders), sum(total_revenue_inr)
    FROM monthly_revenue
    UNION ALL SELECT 'category_performance', count(*), sum(num_orders), sum(total_revenue_inr)
    FROM category_performance
    UNION ALL SELECT 'region_performance', count(*), sum(total_orders), sum(total_revenue_inr)
    FROM region_performance
    UNION ALL SELECT 'company_comparison', count(*), sum(total_orders), sum(total_revenue_inr)
    FROM company_comparison
    UNION ALL SELECT 'payment_mode_summary', count(*), sum(total_orders), sum(total_revenue_inr)
    FROM payment_mode_summary
    UNION ALL SELECT 'top_products', count(*), NULL, sum(total_revenue_inr)
    FROM top_products
)
SELECT table_name, row_count,
       CASE WHEN table_name <> 'top_products' THEN coalesce(orders, 0) END::BIGINT AS total_orders,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue_inr
FROM sums
