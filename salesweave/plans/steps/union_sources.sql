-- needs: clean_company_a, clean_company_b
SELECT * FROM clean_company_a UNION ALL SELECT * FROM clean_company_b
