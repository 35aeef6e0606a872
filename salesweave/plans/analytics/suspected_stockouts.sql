-- needs: trading_orders
WITH days AS (
    SELECT source_company, product_name, order_date, last_trading_day, count(*) AS orders,
           coalesce(sum(line_total_inr) * 100, 0)::HUGEINT AS paise
    FROM trading_orders
    WHERE order_date <= last_trading_day
    GROUP BY ALL
), pauses AS (
    SELECT source_company, product_name, order_date + 1 AS first_silent_day,
           (coalesce(lead(order_date) OVER product, last_trading_day + 1) - order_date - 1)::INT
               AS silent_days,
           (sum(orders) OVER (product RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS recent_orders,
           sum(paise) OVER (product RANGE INTERVAL 27 DAYS PRECEDING) AS recent_paise,
           lead(order_date) OVER product IS NULL AS is_open
    FROM days
    WINDOW product AS (PARTITION BY source_company, product_name ORDER BY order_date)
)
SELECT * EXCLUDE (recent_paise, is_open), pow(28 / (28 + silent_days), recent_orders) AS chance,
       (round_even(recent_paise * silent_days / 28, 0)::BIGINT * 0.01)::DECIMAL(18, 2)
           AS lost_revenue_inr,
       CASE WHEN is_open THEN 'open' WHEN silent_days > 60 THEN 'long' ELSE 'ended' END AS kind
FROM pauses
WHERE chance < 0.0001
