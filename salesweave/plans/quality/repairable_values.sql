-- needs: conformed_rows
WITH dates AS (
    SELECT *, translate(regexp_replace(regexp_replace(
                  regexp_replace(raw_order_date, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                  '[ T]\d\d?:\d\d(:\d\d)?$', ''), '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'), '/.', '--') AS text
    FROM conformed_rows
    WHERE order_date IS NULL
), readings AS (
    SELECT dates.*, try_strptime(text, '%Y-%m-%d')::DATE AS reading, source_rank = 0 AS own
    FROM dates WHERE regexp_full_match(text, '\d{4}-\d\d?-\d\d?')
    UNION ALL
    SELECT dates.*, try_strptime(text, '%d-%m-%Y')::DATE, source_rank = 1
    FROM dates WHERE regexp_full_match(text, '\d\d?-\d\d?-\d{4}')
    UNION ALL
    SELECT dates.*, try_strptime(text, '%m-%d-%Y')::DATE, false
    FROM dates WHERE regexp_full_match(text, '\d\d?-\d\d?-\d{4}')
), numbers AS (
    SELECT source_company, row_no, order_id, ['quantity', 'qtysold'][source_rank + 1] AS field_name,
           raw_quantity AS raw_value, regexp_replace(raw_quantity, ' ?(pcs|units?)$', '') AS bare
    FROM conformed_rows WHERE quantity IS NULL
    UNION ALL
    SELECT source_company, row_no, order_id, ['unit_price_inr', 'unitpriceusd'][source_rank + 1],
           raw_unit_price_inr, replace(raw_unit_price_inr, ['₹', '$'][source_rank + 1], '')
    FROM conformed_rows WHERE unit_price_inr IS NULL
), plain AS (
    SELECT * EXCLUDE (bare),
           translate(regexp_replace(bare, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                     '०१२३४५६७८९', '0123456789') AS text,
           CASE WHEN regexp_full_match(text, '-?[1-9]\d{0,2}(,\d{2,3})?,\d{3}(\.\d+)?')
                THEN replace(text, ',', '')
                ELSE regexp_replace(text, '^(-?\d+),(\d\d?)$', '\1.\2') END AS repaired_value
    FROM numbers
)
SELECT * EXCLUDE (text)
FROM plain
WHERE regexp_full_match(repaired_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND TRY_CAST(repaired_value AS DECIMAL(27, 20)) IS NOT NULL
UNION ALL
SELECT source_company, row_no, order_id, ['order_date', 'txndate'][source_rank + 1], raw_order_date,
       CASE WHEN source_rank = 0 THEN strftime(reading, '%Y-%m-%d') ELSE strftime(reading, '%d-%m-%Y') END
FROM readings
WHERE year(reading) BETWEEN 1678 AND 2261 AND (own OR reading <= landed_at::DATE)
QUALIFY row_number() OVER (PARTITION BY source_company, row_no ORDER BY own DESC, reading DESC) = 1
