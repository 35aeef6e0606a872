-- needs: usable_rows
SELECT source_company, row_no, quantity, unit_price_inr, line_total_inr FROM usable_rows
