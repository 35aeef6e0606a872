-- The first usable row of each order id, with its origin, raw fields and month.
-- needs: usable_rows
SELECT * FROM usable_rows WHERE place = 1
