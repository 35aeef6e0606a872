-- needs: kept_rows
WITH listed AS (
    SELECT source_company,
           regexp_replace(product_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS product_name,
           count(*) AS listings
    FROM product_catalog GROUP BY 1, 2
), sold AS (
    SELECT source_company, product_name, count(*) AS sales_rows, sum(line_total_inr) AS revenue,
           max(order_date) AS last_order_date
    FROM kept_rows GROUP BY ALL
)
SELECT source_company, product_name, coalesce(listed.listings, 0) AS listings,
       coalesce(sold.sales_rows, 0) AS sales_rows,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue_inr, last_order_date,
       CASE WHEN listed.listings IS NULL THEN 'unlisted'
            WHEN sold.sales_rows IS NULL THEN 'unsold' ELSE 'selling' END AS status
FROM listed
FULL JOIN sold USING (source_company, product_name)
WHERE product_name <> ''
