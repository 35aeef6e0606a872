-- needs: usable_rows
SELECT order_id, order_date, product_name, category, quantity, unit_price_inr, region, payment_mode,
       source_company, line_total_inr, row_no, landed_at
FROM usable_rows
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_company, order_id
                           ORDER BY landed_at DESC, row_no DESC) = 1
