-- needs: usable_rows
SELECT order_id, a.row_no AS a_row_no, b.row_no AS b_row_no, a.landed_at AS a_landed_at,
       b.landed_at AS b_landed_at, b.line_total_inr AS b_line_total_inr
FROM usable_rows a
JOIN usable_rows b USING (order_id)
WHERE a.source_company = 'Company A' AND b.source_company = 'Company B'
  AND b.landed_at BETWEEN a.landed_at - INTERVAL 168 HOURS AND a.landed_at + INTERVAL 168 HOURS
