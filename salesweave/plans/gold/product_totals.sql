-- Units and revenue of every product.
-- needs: kept_rows
SELECT product_name, category, source_company, sum(quantity)::BIGINT AS total_units_sold,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
FROM kept_rows
WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
