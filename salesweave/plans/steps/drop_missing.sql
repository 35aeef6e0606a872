-- needs: usable_rows
SELECT source_company, row_no, raw_quantity, quantity FROM usable_rows
