-- needs: kept_rows, current_labels
WITH restated AS (
    SELECT order_id, k.category AS old_category, coalesce(c.unified_label, 'Unmapped') AS category,
           k.region AS old_region, coalesce(r.unified_label, 'Unknown') AS region
    FROM kept_rows k
    LEFT JOIN current_labels c
      ON c.source_company = 'Company B' AND c.field_name = 'category' AND c.source_label = raw_category
    LEFT JOIN current_labels r
      ON r.source_company = 'Company B' AND r.field_name = 'region' AND r.source_label = raw_region
    WHERE k.source_company = 'Company B'
)
SELECT *, category <> old_category OR region <> old_region AS changed FROM restated
