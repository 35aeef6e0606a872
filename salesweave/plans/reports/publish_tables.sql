-- needs: build_gold
SELECT 'unified_sales' AS table_name, 'loaded' AS status, count(*) AS row_count FROM kept_rows
UNION ALL
SELECT table_name, 'loaded', row_count FROM build_gold
