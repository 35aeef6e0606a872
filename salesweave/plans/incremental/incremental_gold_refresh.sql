-- needs: product_totals
WITH earlier_rows AS (
    SELECT * FROM usable_rows
    WHERE landed_at < TIMESTAMP '2024-04-01'
    QUALIFY place = min(place) OVER (PARTITION BY order_id)
), earlier AS (
    SELECT product_name, category, source_company, sum(line_total_inr) AS revenue
    FROM earlier_rows GROUP BY ALL
)
SELECT p.*, (total_revenue_inr - coalesce(revenue, 0))::DECIMAL(28, 2) AS revenue_change_inr
FROM product_totals p
LEFT JOIN earlier USING (product_name, category, source_company)
