-- Customs quantity per export invoice and product.
WITH f AS (SELECT split_part(line, '|', 2) AS code, arg_min(split_part(line, '|', 1), line_no) AS customs_code
           FROM catalog_lines WHERE catalog = 'tariff_fraction' AND line_no > 1 GROUP BY 1),
u AS (SELECT customs_code, min(uom_id) AS uom_id FROM units WHERE customs_code IS NOT NULL GROUP BY 1),
x AS (SELECT l.invoice_id, l.product_id,
             CASE WHEN u.uom_id IS NULL THEN CAST(0 AS DECIMAL(18, 3))
                  WHEN lu.category = cu.category
                       THEN CAST(round(l.quantity * lu.size / cu.size, 3) AS DECIMAL(18, 3)) END AS q
      FROM ledger_lines l
      JOIN ledger_invoices i ON i.invoice_id = l.invoice_id AND i.is_trade
      LEFT JOIN products p ON p.product_id = l.product_id
      LEFT JOIN f ON f.code = p.tariff_code
      LEFT JOIN u ON u.customs_code = f.customs_code
      LEFT JOIN units lu ON lu.uom_id = l.uom_id
      LEFT JOIN units cu ON cu.uom_id = u.uom_id
      WHERE l.product_id IS NOT NULL)
SELECT invoice_id, product_id, CAST(COALESCE(sum(q), 0) AS DECIMAL(18, 3)) AS customs_quantity
FROM x GROUP BY 1, 2
