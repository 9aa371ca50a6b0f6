-- Tariff fractions with the customs unit resolved and validity dates parsed.
WITH f AS (SELECT DISTINCT line_no, line FROM catalog_lines WHERE catalog = 'tariff_fraction' AND line_no > 1),
u AS (SELECT customs_code, min(uom_id) AS uom_id FROM units WHERE customs_code IS NOT NULL GROUP BY 1)
SELECT f.line_no, split_part(f.line, '|', 2) AS code, split_part(f.line, '|', 3) AS name,
       split_part(f.line, '|', 1) AS customs_uom_code, u.uom_id,
       CASE WHEN regexp_full_match(split_part(f.line, '|', 4), '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(split_part(f.line, '|', 4) AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(split_part(f.line, '|', 5), '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(split_part(f.line, '|', 5) AS DATE) END AS end_date,
       true AS active
FROM f LEFT JOIN u ON u.customs_code = split_part(f.line, '|', 1)
