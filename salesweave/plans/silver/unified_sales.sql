-- needs: kept_rows
SELECT order_id, order_date, product_name, category, quantity, unit_price_inr, region, payment_mode,
       source_company, line_total_inr
FROM kept_rows
