-- needs: usable_rows
WITH states AS (
    SELECT *, [order_date::TEXT, product_name, category, quantity::TEXT, unit_price_inr::TEXT,
               region, payment_mode] AS state
    FROM usable_rows
    WHERE order_id IS NOT NULL
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY source_company, order_id ORDER BY landed_at, row_no)
)
SELECT order_id, order_date, product_name, category, quantity, unit_price_inr, region, payment_mode,
       source_company, row_number() OVER arrival AS version_no, landed_at AS valid_from,
       lead(landed_at) OVER arrival AS valid_to
FROM starts
WINDOW arrival AS (PARTITION BY source_company, order_id ORDER BY landed_at, row_no)
