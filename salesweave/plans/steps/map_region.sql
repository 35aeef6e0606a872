-- needs: conformed_rows
SELECT row_no, raw_region, region
FROM conformed_rows
WHERE source_company = 'Company B'
