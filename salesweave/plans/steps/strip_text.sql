-- needs: conformed_rows
SELECT row_no, raw_product_name, product_name
FROM conformed_rows
WHERE source_company = 'Company B'
