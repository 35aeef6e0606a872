-- Every raw row with its typed, shared columns.
-- needs: raw_rows
WITH rules AS (
    SELECT *, source_rank = 0 AS is_a,
           CASE WHEN source_rank = 0
                THEN ['', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
                      'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']
                ELSE [] END AS markers,
           CASE WHEN regexp_full_match(raw_quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(raw_quantity AS DECIMAL(27, 20)) END AS quantity_number,
           CASE WHEN regexp_full_match(raw_unit_price_inr, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(raw_unit_price_inr AS DECIMAL(27, 20)) END
               * CASE WHEN source_rank = 0 THEN 100 ELSE 8300 END AS paise,
           CASE WHEN source_rank = 0 AND regexp_full_match(raw_order_date, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(raw_order_date, '%Y-%m-%d')
                WHEN source_rank = 1 AND regexp_full_match(raw_order_date, '\d\d?-\d\d?-\d{4}')
                THEN try_strptime(raw_order_date, '%d-%m-%Y') END::DATE AS any_date
    FROM raw_rows
), typed AS (
    SELECT * EXCLUDE (is_a, markers, paise, any_date),
           CASE WHEN NOT list_contains(markers, raw_order_id) THEN raw_order_id END AS order_id,
           CASE WHEN year(any_date) BETWEEN 1678 AND 2261 THEN any_date END AS order_date,
           CASE WHEN NOT list_contains(markers, raw_product_name)
                THEN regexp_replace(raw_product_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           END AS product_name,
           CASE WHEN list_contains(markers, raw_category) THEN NULL
                WHEN is_a THEN regexp_replace(raw_category, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                WHEN raw_category = 'Cooking Oils' THEN 'Edible Oils'
                WHEN raw_category = 'Household' THEN 'Home Care'
                WHEN raw_category IN ('Beverages', 'Personal Care') THEN raw_category
                WHEN raw_category = 'Snacks & Confectionery' THEN 'Snacks'
                WHEN raw_category = 'Staples & Grains' THEN 'Staples'
                ELSE 'Unmapped' END AS category,
           trunc(quantity_number)::BIGINT AS quantity,
           ((floor(paise)::BIGINT
             + (paise - floor(paise) > 0.5 OR (paise - floor(paise) = 0.5 AND floor(paise) % 2 <> 0))::INT
            ) * 0.01)::DECIMAL(18, 2) AS unit_price_inr,
           CASE WHEN is_a AND NOT list_contains(markers, raw_region) THEN raw_region
                WHEN NOT is_a AND raw_region IN ('North', 'South', 'East', 'West') THEN raw_region || ' Zone'
                ELSE 'Unknown' END AS region,
           CASE WHEN NOT list_contains(markers, raw_payment_mode) THEN raw_payment_mode END AS payment_mode,
           raw_region IS NULL OR list_contains(markers, raw_region) AS missing_region
    FROM rules
)
SELECT *, source_rank = 1 AND category = 'Unmapped' AS unmapped_category,
       (quantity * unit_price_inr)::DECIMAL(18, 2) AS line_total_inr,
       coalesce(strftime(order_date, '%Y-%m'), 'NaT') AS month
FROM typed
