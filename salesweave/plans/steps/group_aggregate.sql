-- needs: kept_rows
SELECT category, region, count(order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
FROM kept_rows
WHERE category IS NOT NULL
GROUP BY category, region
