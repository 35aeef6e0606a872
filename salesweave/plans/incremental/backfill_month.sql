-- needs: kept_rows
WITH exact AS (
    SELECT *, CASE WHEN month = '2023-06' AND source_company = 'Company B'
                        AND unit_price_inr IS NOT NULL
                   THEN raw_unit_price_inr::DECIMAL(27, 20) * 8225 END AS paise
    FROM kept_rows
), priced AS (
    SELECT *, coalesce(
        (floor(paise)::BIGINT
         + (paise - floor(paise) > 0.5 OR (paise - floor(paise) = 0.5 AND floor(paise) % 2 <> 0))::INT
        ) * 0.01, unit_price_inr)::DECIMAL(18, 2) AS price
    FROM exact
)
SELECT order_id, order_date, product_name, category, quantity, price AS unit_price_inr, region,
       payment_mode, source_company, (quantity * price)::DECIMAL(18, 2) AS line_total_inr, month
FROM priced
