-- Every unlisted name against every listing of about its length. DuckDB's distance counts bytes, so
-- each character beyond ASCII is first given a byte that no folded name uses.
-- needs: catalog_coverage, standard_names
WITH characters AS (
    SELECT DISTINCT unnest(string_split(folded, '')) AS character FROM standard_names
), alphabet AS (
    SELECT (SELECT coalesce(string_agg(character, ''), '') FROM characters
            WHERE unicode(character) > 127) AS wide,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)
            ANTI JOIN characters ON character = chr(code::INT)) AS spare
), spelled AS MATERIALIZED (
    SELECT product_name, translate(folded, wide, spare) AS text
    FROM standard_names, alphabet
    WHERE folded IS NOT NULL
), unlisted AS MATERIALIZED (
    SELECT source_company, product_name, text
    FROM catalog_coverage JOIN spelled USING (product_name) WHERE status = 'unlisted'
), listed AS MATERIALIZED (
    SELECT source_company, listing_id, text, length(text) + unnest([-2, -1, 0, 1, 2]) AS reach
    FROM product_catalog JOIN spelled USING (product_name)
), nearest AS (
    SELECT u.source_company, u.product_name, listing_id, levenshtein(u.text, l.text)::INT AS distance
    FROM unlisted u
    JOIN listed l ON l.source_company = u.source_company AND reach = length(u.text)
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY u.source_company, u.product_name
                               ORDER BY distance, listing_id) = 1
)
SELECT source_company, product_name, listing_id, distance
FROM unlisted
LEFT JOIN nearest USING (source_company, product_name)
