-- The rows that cleaning keeps, each with its place among the rows of its order id.
-- needs: conformed_rows
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_rank, row_no) AS place
FROM conformed_rows
WHERE quantity IS NOT NULL
