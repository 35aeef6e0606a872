-- needs: conformed_rows
SELECT source_company, landed_at::DATE AS landed_on, count(*) AS raw_rows,
       count(*) - count(order_date) AS unparseable_dates,
       count(*) - count(quantity) AS missing_quantity,
       count(*) - count(unit_price_inr) AS missing_price,
       count(*) FILTER (order_date IS NULL OR line_total_inr IS NULL) AS bad_rows,
       bad_rows * 10 <= count(*) AS passed
FROM conformed_rows
GROUP BY source_company, landed_on
