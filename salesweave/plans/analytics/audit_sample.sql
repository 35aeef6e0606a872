-- needs: kept_rows
SELECT order_id, source_company, month, line_total_inr, count(*) OVER stratum AS stratum_rows
FROM kept_rows
WHERE order_id IS NOT NULL
WINDOW stratum AS (PARTITION BY source_company, month)
QUALIFY row_number() OVER (stratum ORDER BY sha256(order_id)) <= 25
