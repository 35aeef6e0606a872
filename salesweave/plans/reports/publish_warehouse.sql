-- needs: publish_tables
SELECT 1 AS run_no, * FROM publish_tables
UNION ALL
SELECT 2, * FROM publish_tables WHERE table_name <> 'region_performance'
UNION ALL
SELECT 2, 'region_performance', 'skipped', NULL
