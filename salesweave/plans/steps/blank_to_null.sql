-- needs: conformed_rows
SELECT row_no, raw_region, nullif(raw_region, '') AS region
FROM conformed_rows
WHERE source_company = 'Company A'
