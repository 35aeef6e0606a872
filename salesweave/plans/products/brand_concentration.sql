-- needs: unified_sales
WITH brands AS (
    SELECT category, regexp_extract(lower(nfc_normalize(product_name)), '^[^\pZ\t-\r\x85]+') AS brand,
           (sum(line_total_inr) * 100)::HUGEINT AS paise, count(DISTINCT source_company) > 1 AS shared
    FROM unified_sales
    WHERE quantity > 0 AND unit_price_inr > 0 AND product_name <> '' AND category IS NOT NULL
    GROUP BY ALL
)
SELECT category, count(*) AS brands, (sum(paise)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS total_revenue_inr,
       first(brand ORDER BY paise DESC, brand) AS top_brand,
       (round_even(max(paise) * 1000 / sum(paise), 0)::BIGINT * 0.1)::DECIMAL(18, 1) AS top_brand_pct,
       (round_even(coalesce(sum(paise) FILTER (shared), 0) * 1000 / sum(paise), 0)::BIGINT
        * 0.1)::DECIMAL(18, 1) AS shared_brands_pct,
       sum(pow(paise, 2)) * 10000 / pow(sum(paise), 2) AS hhi
FROM brands
GROUP BY category
