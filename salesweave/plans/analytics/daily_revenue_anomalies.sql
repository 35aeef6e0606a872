-- needs: kept_rows
WITH days AS (
    SELECT region, order_date, coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS revenue_inr
    FROM kept_rows WHERE order_date IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT d.region, d.order_date, d.revenue_inr,
           median(e.revenue_inr::DECIMAL(29, 3))::DECIMAL(29, 3) AS baseline_inr
    FROM days d
    JOIN days e
      ON e.region = d.region AND d.order_date - e.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) >= 4 AND baseline_inr > 0
)
SELECT *, CASE WHEN revenue_inr > baseline_inr THEN 'high' ELSE 'low' END AS direction
FROM judged
WHERE revenue_inr > 2 * baseline_inr OR revenue_inr * 2 < baseline_inr
