-- The chains are walked backwards from their ends, which never enters a loop.
-- needs: kept_rows
WITH RECURSIVE chains (listing_id, current_listing_id, hops) AS (
    SELECT listing_id, listing_id, 0
    FROM product_catalog c ANTI JOIN product_catalog n ON n.listing_id = c.replaced_by
    UNION ALL
    SELECT c.listing_id, current_listing_id, hops + 1
    FROM chains JOIN product_catalog c ON c.replaced_by = chains.listing_id
), owners AS (
    SELECT source_company,
           regexp_replace(product_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS product_name,
           min(listing_id) AS listing_id
    FROM product_catalog GROUP BY 1, 2
), earned AS (
    SELECT listing_id, sum(line_total_inr) AS revenue
    FROM kept_rows JOIN owners USING (source_company, product_name)
    WHERE product_name <> ''
    GROUP BY listing_id
)
SELECT listing_id, current_listing_id, hops, coalesce(revenue, 0)::DECIMAL(28, 2) AS own_revenue_inr,
       CASE WHEN current_listing_id IS NOT NULL
            THEN sum(coalesce(revenue, 0)) OVER (PARTITION BY current_listing_id)
       END::DECIMAL(28, 2) AS lineage_revenue_inr
FROM product_catalog
LEFT JOIN chains USING (listing_id)
LEFT JOIN earned USING (listing_id)
