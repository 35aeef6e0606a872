-- needs: conformed_rows
SELECT row_no, raw_category, category
FROM conformed_rows
WHERE source_company = 'Company B'
