-- needs: trading_orders, resolve_misspelled_products, standard_names
WITH orders AS (
    SELECT o.source_company, folded AS product_name, order_date, line_total_inr,
           date_trunc('month', min(order_date) OVER (PARTITION BY o.source_company, folded)) AS launch
    FROM trading_orders o
    LEFT JOIN resolve_misspelled_products USING (source_company, product_name)
    LEFT JOIN product_catalog listed USING (listing_id)
    JOIN standard_names n ON n.product_name = coalesce(listed.product_name, o.product_name)
    WHERE folded IS NOT NULL
), cohorts AS (
    SELECT strftime(launch, '%Y-%m') AS launch_month,
           date_diff('month', launch, date_trunc('month', order_date))::INT AS age_months,
           count(DISTINCT (source_company, product_name)) AS selling_products,
           coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
    FROM orders
    GROUP BY ALL
)
SELECT c.*, l.selling_products AS launched_products,
       (round_even(c.selling_products * 1000 / l.selling_products, 0)::BIGINT * 0.1)::DECIMAL(18, 1)
           AS selling_pct
FROM cohorts c JOIN cohorts l ON l.launch_month = c.launch_month AND l.age_months = 0
