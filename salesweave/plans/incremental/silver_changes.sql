-- needs: usable_rows, kept_rows
WITH earlier AS (
    SELECT * FROM usable_rows
    WHERE landed_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_rank, row_no) = 1
), compared AS (
    SELECT n.order_id, CASE WHEN o.row_no IS NULL THEN 'added' ELSE 'changed' END AS change,
           CASE WHEN o.row_no IS NOT NULL THEN concat_ws(',',
               CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
               CASE WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'product_name' END,
               CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
               CASE WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'quantity' END,
               CASE WHEN o.unit_price_inr IS DISTINCT FROM n.unit_price_inr THEN 'unit_price_inr' END,
               CASE WHEN o.region IS DISTINCT FROM n.region THEN 'region' END,
               CASE WHEN o.payment_mode IS DISTINCT FROM n.payment_mode THEN 'payment_mode' END,
               CASE WHEN o.source_company IS DISTINCT FROM n.source_company THEN 'source_company' END
           ) END AS changed_columns,
           coalesce(n.line_total_inr, 0)::DECIMAL(27, 2) - coalesce(o.line_total_inr, 0)
               AS revenue_change_inr
    FROM kept_rows n LEFT JOIN earlier o ON o.order_id IS NOT DISTINCT FROM n.order_id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
