-- needs: kept_rows
SELECT DISTINCT category FROM kept_rows WHERE category IS NOT NULL
