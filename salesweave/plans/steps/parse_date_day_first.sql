-- needs: conformed_rows
SELECT row_no, raw_order_date, order_date
FROM conformed_rows
WHERE source_company = 'Company B'
