-- needs: unified_sales, current_labels
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(units, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trunc(TRY_CAST(units AS DECIMAL(27, 20)))::BIGINT END AS quantity,
           CASE WHEN regexp_full_match(price_eur, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(price_eur AS DECIMAL(27, 20)) * 9035 END AS paise,
           CASE WHEN regexp_full_match(billed_on, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(billed_on, '%m/%d/%Y')::DATE END AS any_date
    FROM company_c_sales
), codes AS (
    SELECT * FROM current_labels WHERE source_company = 'Company C'
), first_rows AS (
    SELECT invoice_ref AS order_id,
           CASE WHEN year(any_date) BETWEEN 1678 AND 2261 THEN any_date END AS order_date,
           regexp_replace(article, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS product_name,
           coalesce(c.unified_label, 'Unmapped') AS category, quantity,
           ((floor(paise)::BIGINT
             + (paise - floor(paise) > 0.5 OR (paise - floor(paise) = 0.5 AND floor(paise) % 2 <> 0))::INT
            ) * 0.01)::DECIMAL(18, 2) AS unit_price_inr,
           coalesce(r.unified_label, 'Unknown') AS region, p.unified_label AS payment_mode,
           'Company C' AS source_company
    FROM parsed
    LEFT JOIN codes c ON c.field_name = 'category' AND c.source_label = product_group
    LEFT JOIN codes r ON r.field_name = 'region' AND r.source_label = territory
    LEFT JOIN codes p ON p.field_name = 'payment_mode' AND p.source_label = tender
    WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_ref ORDER BY row_no) = 1
)
SELECT * FROM unified_sales
UNION ALL
SELECT c.*, (c.quantity * c.unit_price_inr)::DECIMAL(18, 2)
FROM first_rows c
ANTI JOIN unified_sales s ON s.order_id IS NOT DISTINCT FROM c.order_id
