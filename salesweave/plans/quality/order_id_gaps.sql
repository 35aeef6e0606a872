-- needs: raw_rows
WITH numbers AS (
    SELECT DISTINCT source_company, substr(raw_order_id, 3)::BIGINT AS number
    FROM raw_rows
    WHERE regexp_full_match(raw_order_id, '[AB]-\d{1,18}')
      AND left(raw_order_id, 1) = right(source_company, 1)
), neighbours AS (
    SELECT *, lag(number) OVER (PARTITION BY source_company ORDER BY number) AS previous FROM numbers
)
SELECT source_company, previous + 1 AS first_missing, number - 1 AS last_missing,
       number - previous - 1 AS missing_count
FROM neighbours
WHERE number - previous > 1
