-- needs: conformed_rows
SELECT row_no, raw_quantity, quantity
FROM conformed_rows
WHERE source_company = 'Company A'
