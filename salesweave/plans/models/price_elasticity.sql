-- needs: price_outliers
WITH centred AS (
    SELECT category, source_company, product_name,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           ln(unit_price_inr) - avg(ln(unit_price_inr)) OVER product AS x,
           min(unit_price_inr) OVER product < max(unit_price_inr) OVER product AS varies
    FROM kept_rows k
    ANTI JOIN price_outliers o ON o.order_id IS NOT DISTINCT FROM k.order_id
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND quantity > 0 AND unit_price_inr > 0
    WINDOW product AS (PARTITION BY product_name, category, source_company)
)
SELECT category, count(*) AS observations, count(DISTINCT (source_company, product_name)) AS products,
       sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS elasticity
FROM centred
GROUP BY category
