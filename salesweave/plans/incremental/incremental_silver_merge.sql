-- needs: usable_rows
SELECT order_id, order_date, product_name, category, quantity, unit_price_inr, region, payment_mode,
       source_company, line_total_inr,
       strftime(min(landed_at) OVER (PARTITION BY order_id), '%Y-%m') AS inserted_batch,
       strftime(landed_at, '%Y-%m') AS updated_batch
FROM usable_rows
QUALIFY place = 1
