-- needs: usable_rows
WITH misses AS (
    SELECT 'department' AS field_name, raw_category AS raw_label, *
    FROM usable_rows WHERE category = 'Unmapped'
    UNION ALL
    SELECT 'salesregion', raw_region, * FROM usable_rows WHERE region = 'Unknown'
)
SELECT field_name, raw_label, count(*) AS row_count,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS revenue_inr,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM misses
WHERE source_company = 'Company B'
GROUP BY field_name, raw_label
