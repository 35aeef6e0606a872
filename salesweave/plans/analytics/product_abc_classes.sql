-- needs: product_totals
WITH ranked AS (
    SELECT product_name, category, source_company, total_revenue_inr,
           row_number() OVER best_first AS position,
           (sum(total_revenue_inr) OVER best_first)::DECIMAL(28, 2) AS cumulative_revenue_inr,
           sum(total_revenue_inr) OVER () AS whole
    FROM product_totals
    WHERE total_revenue_inr > 0
    WINDOW best_first AS (ORDER BY total_revenue_inr DESC, product_name, category, source_company)
)
SELECT * EXCLUDE (whole),
       CASE WHEN (cumulative_revenue_inr - total_revenue_inr) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative_revenue_inr - total_revenue_inr) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
