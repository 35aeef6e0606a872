-- needs: usable_rows
SELECT order_id, count(*) AS row_count, count(DISTINCT source_company) AS companies,
       count(DISTINCT (order_date, product_name, category, quantity, unit_price_inr, region,
                       payment_mode)) AS versions,
       min(source_company) FILTER (place = 1) AS kept_company,
       coalesce(sum(line_total_inr) FILTER (place > 1), 0)::DECIMAL(28, 2) AS dropped_revenue_inr
FROM usable_rows
GROUP BY order_id
HAVING count(*) > 1
