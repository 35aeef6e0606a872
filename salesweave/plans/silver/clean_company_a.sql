-- needs: usable_rows
SELECT row_no, order_id, order_date, product_name, category, quantity, unit_price_inr, region,
       payment_mode, source_company
FROM usable_rows
WHERE source_company = 'Company A'
