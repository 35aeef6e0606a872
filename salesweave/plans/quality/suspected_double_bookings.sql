-- needs: kept_rows
SELECT min(order_id) AS first_order_id, source_company, order_date, product_name, quantity,
       unit_price_inr, region, payment_mode, count(*) AS order_count,
       (sum(line_total_inr) - min(line_total_inr))::DECIMAL(28, 2) AS excess_revenue_inr
FROM kept_rows
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
  AND unit_price_inr IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
