-- needs: kept_rows
SELECT r.source_company, r.row_no, r.order_id, r.raw_quantity,
       CASE WHEN r.quantity IS NULL THEN 'missing_quantity' ELSE 'duplicate_order_id' END AS reason,
       k.source_company AS kept_company, k.row_no AS kept_row_no
FROM conformed_rows r
LEFT JOIN kept_rows k ON k.order_id IS NOT DISTINCT FROM r.order_id
WHERE k.row_no IS NULL OR k.source_company <> r.source_company OR k.row_no <> r.row_no
