-- needs: kept_rows
SELECT grouping(month, category, region, source_company, payment_mode)::INT AS rolled_up,
       month, category, region, source_company, payment_mode,
       count(order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
FROM kept_rows
GROUP BY CUBE (month, category, region, source_company, payment_mode)
HAVING count(*) > 0
