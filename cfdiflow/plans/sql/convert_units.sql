-- Quantity and unit price of every ledger line that has a customs unit,
-- expressed in that unit; units of different categories give nulls.
WITH f AS (SELECT split_part(line, '|', 2) AS code, arg_min(split_part(line, '|', 1), line_no) AS customs_code
           FROM catalog_lines WHERE catalog = 'tariff_fraction' AND line_no > 1 GROUP BY 1),
u AS (SELECT customs_code, min(uom_id) AS uom_id FROM units WHERE customs_code IS NOT NULL GROUP BY 1),
e AS (SELECT l.invoice_id, l.line_no, l.uom_id, l.quantity, l.price_unit, u.uom_id AS customs_uom_id
      FROM ledger_lines l
      LEFT JOIN products p ON p.product_id = l.product_id
      LEFT JOIN f ON f.code = p.tariff_code
      LEFT JOIN u ON u.customs_code = f.customs_code)
SELECT e.invoice_id, e.line_no, e.customs_uom_id,
       CASE WHEN lu.category = cu.category
            THEN CAST(round(CAST(e.quantity AS DECIMAL(38, 12)) * lu.size / cu.size, 3) AS DECIMAL(18, 3)) END AS customs_quantity,
       CASE WHEN lu.category = cu.category
            THEN CAST(round(CAST(e.price_unit AS DECIMAL(38, 12)) * cu.size / lu.size, 6) AS DECIMAL(18, 6)) END AS customs_price,
       NOT COALESCE(lu.category = cu.category, false) AS incompatible
FROM e
LEFT JOIN units lu ON lu.uom_id = e.uom_id
LEFT JOIN units cu ON cu.uom_id = e.customs_uom_id
WHERE e.customs_uom_id IS NOT NULL
