-- needs: kept_rows
SELECT source_company, month, count(*) AS sales_rows,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_days,
       max(delay) AS max_days,
       count(*) FILTER (delay > 7) AS late_rows,
       coalesce(sum(line_total_inr) FILTER (delay > 7), 0)::DECIMAL(28, 2) AS late_revenue_inr
FROM (SELECT *, (landed_at::DATE - order_date)::INT AS delay FROM kept_rows)
WHERE delay IS NOT NULL
GROUP BY source_company, month
