-- needs: raw_rows
SELECT source_company, row_no, source_rank, raw_order_id FROM raw_rows
