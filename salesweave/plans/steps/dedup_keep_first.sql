-- needs: kept_rows
SELECT order_id, source_company, row_no FROM kept_rows
