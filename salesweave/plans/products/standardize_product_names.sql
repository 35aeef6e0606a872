-- needs: standard_names
SELECT listing_id, base_name, pack_size, pack_unit
FROM product_catalog
LEFT JOIN standard_names USING (product_name)
