-- needs: quality_counts, usable_rows
WITH per_feed AS (
    SELECT stage,
           unnest(['raw_rows', 'unparseable_dates', 'missing_quantity', 'missing_region',
                   'unmapped_category', 'cleaned_rows']) AS metric,
           unnest([raw_rows, unparseable_dates, missing_quantity, missing_region,
                   unmapped_category, raw_rows - missing_quantity]) AS value
    FROM (VALUES ('Company A'), ('Company B')) stages(stage)
    LEFT JOIN quality_counts ON source_company = stage
)
SELECT stage, metric, coalesce(value, 0) AS value
FROM per_feed
WHERE stage = 'Company B' OR metric <> 'unmapped_category'
UNION ALL
SELECT 'merge', 'duplicates_dropped', count(*) FROM usable_rows WHERE place > 1
UNION ALL
SELECT 'merge', 'final_rows', count(*) FROM usable_rows WHERE place = 1
