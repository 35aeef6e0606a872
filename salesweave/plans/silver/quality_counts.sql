-- needs: conformed_rows
SELECT source_company, count(*) AS raw_rows,
       count(*) FILTER (order_date IS NULL) AS unparseable_dates,
       count(*) FILTER (quantity IS NULL) AS missing_quantity,
       count(quantity) FILTER (missing_region) AS missing_region,
       count(quantity) FILTER (unmapped_category) AS unmapped_category
FROM conformed_rows
GROUP BY source_company
