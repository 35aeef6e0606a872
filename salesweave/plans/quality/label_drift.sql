-- needs: raw_rows
WITH cells AS (
    SELECT source_company, date_trunc('month', landed_at) AS start,
           unnest(['category', 'region', 'payment_mode']) AS field_name,
           unnest([raw_category, raw_region, raw_payment_mode]) AS label
    FROM raw_rows
), counts AS (
    SELECT source_company, field_name, strftime(start + to_months(later), '%Y-%m') AS landed_month,
           label, count(*) FILTER (later = 0) AS now, count(*) FILTER (later = 1) AS before
    FROM (SELECT *, unnest([0, 1]) AS later FROM cells)
    GROUP BY ALL
), moves AS (
    SELECT *, now * sum(before) OVER delivery - before * sum(now) OVER delivery AS move,
           sum(before) OVER delivery * sum(now) OVER delivery AS whole
    FROM counts
    WINDOW delivery AS (PARTITION BY source_company, field_name, landed_month)
)
SELECT source_company, field_name, landed_month, sum(now)::BIGINT AS raw_rows,
       count(*) FILTER (before = 0) AS new_labels, count(*) FILTER (now = 0) AS vanished_labels,
       (round_even(sum(abs(move)) * 500 / whole, 0)::BIGINT * 0.1)::DECIMAL(18, 1) AS drift_pct,
       first(label ORDER BY abs(move) DESC, label NULLS FIRST) AS moved_most,
       (round_even(first(move ORDER BY abs(move) DESC, label NULLS FIRST) * 1000 / whole, 0)::BIGINT
        * 0.1)::DECIMAL(18, 1) AS moved_pct
FROM moves
WHERE whole > 0
GROUP BY source_company, field_name, landed_month, whole
