-- needs: conformed_rows
SELECT row_no, raw_quantity, quantity_number::DECIMAL(17, 10) AS quantity
FROM conformed_rows
WHERE source_company = 'Company A'
