-- needs: kept_rows
SELECT category, sum(quantity)::BIGINT AS total_units_sold,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr,
       count(order_id) AS num_orders,
       (round_even((total_revenue_inr * 100)::HUGEINT / nullif(num_orders, 0), 0)::BIGINT
        * 0.01)::DECIMAL(18, 2) AS avg_order_value_inr
FROM kept_rows
WHERE category IS NOT NULL
GROUP BY category
