-- needs: conformed_rows
SELECT row_no, raw_unit_price_inr, unit_price_inr
FROM conformed_rows
WHERE source_company = 'Company B'
