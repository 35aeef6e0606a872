-- needs: conformed_rows
SELECT row_no, raw_region, coalesce(raw_region, 'Unknown') AS region
FROM conformed_rows
WHERE source_company = 'Company B'
