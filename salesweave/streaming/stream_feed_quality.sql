-- needs: conformed_rows
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, landed_at) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM conformed_rows
)
SELECT source_company, window_start, count(*) AS raw_rows,
       count(*) - count(order_date) AS unparseable_dates,
       count(*) - count(quantity) AS missing_quantity,
       count(quantity) FILTER (missing_region) AS missing_region,
       count(quantity) FILTER (unmapped_category) AS unmapped_category
FROM windowed
GROUP BY source_company, window_start
