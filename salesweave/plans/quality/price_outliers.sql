-- needs: kept_rows
WITH judged AS (
    SELECT order_id, source_company, product_name, unit_price_inr,
           (median(unit_price_inr::DECIMAL(19, 3)) OVER product)::DECIMAL(19, 3) AS median_price_inr
    FROM kept_rows
    WHERE product_name IS NOT NULL AND unit_price_inr IS NOT NULL
    WINDOW product AS (PARTITION BY source_company, product_name)
    QUALIFY count(*) OVER product >= 5 AND median_price_inr > 0
)
SELECT *, CASE WHEN unit_price_inr > median_price_inr THEN 'high' ELSE 'low' END AS direction
FROM judged
WHERE unit_price_inr > 5 * median_price_inr OR unit_price_inr * 5 < median_price_inr
