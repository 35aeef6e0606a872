-- needs: unified_sales, price_outliers
WITH orders AS (
    SELECT s.*, o.direction
    FROM unified_sales s LEFT JOIN price_outliers o ON s.order_id IS NOT DISTINCT FROM o.order_id
), weeks AS (
    SELECT source_company, product_name, sum(quantity) FILTER (direction IS NULL) AS units,
           (sum(line_total_inr) FILTER (direction IS NULL) * 100)::HUGEINT AS paise,
           count(direction) AS suspects
    FROM orders
    WHERE quantity > 0 AND unit_price_inr > 0 AND product_name <> '' AND order_date IS NOT NULL
    GROUP BY source_company, product_name, date_trunc('week', order_date)
), judged AS (
    SELECT *, paise // units * 100
              <= median((paise // units)::DOUBLE) OVER (PARTITION BY source_company, product_name) * 93
              AS offer
    FROM weeks
), products AS (
    SELECT source_company, product_name,
           count(*) FILTER (NOT offer) AS regular_weeks, count(*) FILTER (offer) AS offer_weeks,
           sum(units) FILTER (NOT offer) AS regular_units, sum(units) FILTER (offer) AS offer_units,
           sum(paise) FILTER (NOT offer) AS regular_paise, sum(paise) FILTER (offer) AS offer_paise,
           sum(suspects)::BIGINT AS suspect_orders
    FROM judged
    GROUP BY ALL
)
SELECT source_company, product_name, regular_weeks, offer_weeks,
       (round_even(regular_paise / regular_units, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS regular_price_inr,
       (round_even(offer_paise / offer_units, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS offer_price_inr,
       (round_even((offer_units * regular_weeks - regular_units * offer_weeks) * 1000
                   / (regular_units * offer_weeks), 0)::BIGINT * 0.1)::DECIMAL(18, 1) AS lift_pct,
       ((offer_paise - round_even(regular_paise / regular_weeks, 0)::BIGINT * offer_weeks)::BIGINT
        * 0.01)::DECIMAL(28, 2) AS extra_revenue_inr,
       suspect_orders
FROM products
WHERE regular_weeks >= 8 AND offer_weeks > 0
