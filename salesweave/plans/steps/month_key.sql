-- needs: conformed_rows
SELECT source_company, row_no, order_date, month FROM conformed_rows
