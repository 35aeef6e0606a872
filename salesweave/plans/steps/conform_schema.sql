-- needs: raw_rows
SELECT * EXCLUDE (source_company, source_rank, landed_at)
FROM raw_rows
WHERE source_company = 'Company B'
