-- Silver is built again for each month, from the rows landed before its close.
-- needs: monthly_revenue
WITH known AS (
    SELECT m.month AS closing, r.month, order_id, line_total_inr
    FROM monthly_revenue m
    JOIN usable_rows r ON strftime(landed_at, '%Y-%m') <= m.month
    QUALIFY place = min(place) OVER (PARTITION BY m.month, order_id)
), at_close AS (
    SELECT month, count(order_id) AS orders, sum(line_total_inr) AS revenue
    FROM known WHERE month = closing GROUP BY month
)
SELECT month, coalesce(orders, 0) AS orders_at_close,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue_at_close_inr,
       total_orders AS final_orders, total_revenue_inr AS final_revenue_inr,
       (final_revenue_inr - revenue_at_close_inr)::DECIMAL(28, 2) AS restated_inr
FROM monthly_revenue
LEFT JOIN at_close USING (month)
WHERE month <> 'NaT'
