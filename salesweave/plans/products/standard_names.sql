-- The folded and standard form of every listed or sold name.
-- needs: kept_rows
WITH names AS (
    SELECT product_name FROM product_catalog UNION SELECT product_name FROM kept_rows
), parts AS (
    SELECT product_name,
           nullif(trim(regexp_replace(lower(nfc_normalize(product_name)), '[\pZ\t-\r\x85]+', ' ', 'g')), '')
               AS folded,
           regexp_extract(folded, '( (\d{1,6}(?:\.\d{1,3})?) ?(g|gm|kg|ml|l|litre|pcs))$',
                          ['ending', 'amount', 'unit']) AS pack
    FROM names
)
SELECT product_name, folded, left(folded, length(folded) - length(pack.ending)) AS base_name,
       (nullif(pack.amount, '')::DECIMAL(12, 3)
        * CASE WHEN pack.unit IN ('kg', 'l', 'litre') THEN 1000 ELSE 1 END)::DECIMAL(12, 3) AS pack_size,
       CASE WHEN pack.unit IN ('g', 'gm', 'kg') THEN 'g'
            WHEN pack.unit IN ('ml', 'l', 'litre') THEN 'ml'
            WHEN pack.unit = 'pcs' THEN 'pcs' END AS pack_unit
FROM parts
