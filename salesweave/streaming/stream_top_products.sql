-- needs: kept_rows
WITH totals AS (
    SELECT month, product_name, category, source_company, sum(quantity)::BIGINT AS total_units_sold,
           coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
    FROM kept_rows
    WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT month, row_number() OVER best_first AS position, * EXCLUDE (month)
FROM totals
WINDOW best_first AS (PARTITION BY month
                      ORDER BY total_revenue_inr DESC, product_name, category, source_company)
QUALIFY position <= 15
