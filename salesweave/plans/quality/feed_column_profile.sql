WITH cells AS (
    SELECT 'Company A' AS source_company, column_name, value
    FROM company_a_sales
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, order_date, product_name, category, quantity, unit_price_inr, region, payment_mode))
    UNION ALL
    SELECT 'Company B', column_name, value
    FROM company_b_sales
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        transactionid, txndate, itemname, department, qtysold, unitpriceusd, salesregion, paymenttype))
), most_frequent AS (
    SELECT source_company, column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY source_company, column_name, value
    QUALIFY row_number() OVER (PARTITION BY source_company, column_name
                               ORDER BY count(*) DESC, value) = 1
)
SELECT source_company, column_name, count(*) AS total_rows, count(*) - count(value) AS null_values,
       count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x85]*')) AS blank_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM cells
LEFT JOIN most_frequent USING (source_company, column_name)
GROUP BY source_company, column_name
