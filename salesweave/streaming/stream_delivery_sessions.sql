-- needs: conformed_rows
WITH pauses AS (
    SELECT *, landed_at > lag(landed_at) OVER arrival + INTERVAL 2 HOURS AS opens
    FROM conformed_rows
    WINDOW arrival AS (PARTITION BY source_company ORDER BY landed_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_company ORDER BY landed_at) AS run
    FROM pauses
)
SELECT source_company, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) AS raw_rows, count(*) FILTER (landed_at::DATE - order_date > 7) AS late_rows
FROM numbered
GROUP BY source_company, run
