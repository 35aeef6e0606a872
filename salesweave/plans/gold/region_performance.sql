-- needs: kept_rows
SELECT region, count(order_id) AS total_orders,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
FROM kept_rows
GROUP BY region
