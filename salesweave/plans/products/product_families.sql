-- Each listing spreads its id over links to higher listings. Only a family's lowest reaches them all.
WITH RECURSIVE pairs (one, other) AS (
    SELECT listing_id, min(listing_id) OVER (PARTITION BY barcode)
    FROM product_catalog
    WHERE replace(barcode, '0', '') <> ''
    UNION
    SELECT x.listing_id, y.listing_id
    FROM product_catalog x JOIN product_catalog y ON x.replaced_by = y.listing_id
), links (a, b) AS (
    SELECT unnest([one, other]), unnest([other, one]) FROM pairs
), reached (listing_id, origin) AS (
    SELECT listing_id, listing_id FROM product_catalog
    UNION
    SELECT b, origin FROM reached JOIN links ON a = listing_id WHERE origin < b
), members AS (
    SELECT listing_id, source_company, min(origin) AS family_id
    FROM reached JOIN product_catalog USING (listing_id)
    GROUP BY ALL
), families AS (
    SELECT family_id, count(*) AS family_size, count(DISTINCT source_company) AS companies
    FROM members
    GROUP BY family_id
)
SELECT listing_id, family_id, family_size, companies
FROM members JOIN families USING (family_id)
