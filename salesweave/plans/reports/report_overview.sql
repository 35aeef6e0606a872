-- needs: kept_rows
SELECT count(*) AS total_orders, sum(line_total_inr)::DECIMAL(28, 2) AS total_revenue_inr,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT source_company) AS num_companies, count(DISTINCT category) AS num_categories
FROM kept_rows
