-- needs: kept_rows
WITH days AS (
    SELECT source_company, product_name, order_date, sum(quantity)::BIGINT AS units_sold,
           coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS revenue_inr
    FROM kept_rows
    WHERE order_date IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(revenue_inr) OVER (product RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(28, 2)
           AS revenue_7d_inr,
       (sum(revenue_inr) OVER (product RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(28, 2)
           AS revenue_28d_inr,
       (order_date - lag(order_date) OVER product)::INT AS days_since_previous
FROM days
WINDOW product AS (PARTITION BY source_company, product_name ORDER BY order_date)
