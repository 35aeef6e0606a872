-- needs: kept_rows
WITH products AS (
    SELECT product_name, category, source_company,
           sum(quantity) FILTER (year(order_date) = 2023) AS base_units,
           sum(line_total_inr) FILTER (year(order_date) = 2023) AS base,
           sum(quantity) FILTER (year(order_date) = 2024) AS later_units,
           sum(line_total_inr) FILTER (year(order_date) = 2024) AS later
    FROM kept_rows
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND quantity > 0 AND unit_price_inr > 0
      AND year(order_date) IN (2023, 2024) AND month(order_date) <= 6
    GROUP BY ALL
)
SELECT category, coalesce(sum(base), 0)::DECIMAL(28, 2) AS base_revenue_inr,
       coalesce(sum(later), 0)::DECIMAL(28, 2) AS current_revenue_inr,
       coalesce(sum((later_units - base_units) * (base::DOUBLE / base_units)), 0)
           AS volume_effect_inr,
       coalesce(sum((later::DOUBLE / later_units - base::DOUBLE / base_units) * later_units), 0)
           AS price_effect_inr,
       coalesce(sum(later) FILTER (base IS NULL), 0)::DECIMAL(28, 2) AS new_revenue_inr,
       coalesce(sum(base) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS lost_revenue_inr
FROM products
GROUP BY category
