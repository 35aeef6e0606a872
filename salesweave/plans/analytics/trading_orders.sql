-- The named orders that sold something on a day that is no stray, with the last trading day.
-- needs: unified_sales
WITH orders AS (
    SELECT * FROM unified_sales
    WHERE quantity > 0 AND product_name IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT source_company, order_date, count(*) AS orders,
           order_date - lag(order_date) OVER (PARTITION BY source_company ORDER BY order_date) AS gap
    FROM orders
    GROUP BY source_company, order_date
), parted AS (
    SELECT *, count(*) FILTER (gap > 3653) OVER (PARTITION BY source_company ORDER BY order_date) AS part
    FROM days
), judged AS (
    SELECT *, orders >= avg(orders) OVER (PARTITION BY source_company, part) * 0.1::DOUBLE AS is_busy
    FROM parted
), periods AS (
    SELECT source_company, min(order_date) AS first_day, max(order_date) AS last_day,
           max(order_date) FILTER (is_busy) AS last_trading_day
    FROM judged
    GROUP BY source_company, part
    QUALIFY row_number() OVER (PARTITION BY source_company ORDER BY sum(orders) DESC, part DESC) = 1
)
SELECT orders.*, last_trading_day
FROM orders JOIN periods USING (source_company)
WHERE order_date BETWEEN first_day AND last_day
