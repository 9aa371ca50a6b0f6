-- Printed-invoice line data: description, codes, stored amounts and tax labels,
-- with tariff, product attributes and USD value on export invoice lines.
WITH f AS (SELECT split_part(line, '|', 2) AS code, arg_min(split_part(line, '|', 1), line_no) AS customs_code
           FROM catalog_lines WHERE catalog = 'tariff_fraction' AND line_no > 1 GROUP BY 1),
u AS (SELECT customs_code, min(uom_id) AS uom_id FROM units WHERE customs_code IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT company_id, currency_code, rate_date, rate FROM fx_rates),
e AS (SELECT l.invoice_id, l.line_no, l.product_id, l.uom_id, l.quantity, l.price_unit, l.subtotal,
             COALESCE(i.is_trade, false) AS is_trade, i.company_id, i.currency_code, i.invoice_date,
             u.uom_id AS customs_uom_id, p.tariff_code, f.customs_code
      FROM ledger_lines l
      LEFT JOIN ledger_invoices i ON i.invoice_id = l.invoice_id
      LEFT JOIN products p ON p.product_id = l.product_id
      LEFT JOIN f ON f.code = p.tariff_code
      LEFT JOIN u ON u.customs_code = f.customs_code),
c AS (SELECT e.*, lu.category = cu.category AS compatible, lu.size AS line_size, cu.size AS customs_size,
             (SELECT arg_max(r.rate, r.rate_date) FROM r WHERE r.company_id = e.company_id
                 AND r.currency_code = e.currency_code AND r.rate_date <= e.invoice_date) AS from_rate,
             (SELECT arg_max(r.rate, r.rate_date) FROM r WHERE r.company_id = e.company_id
                 AND r.currency_code = 'USD' AND r.rate_date <= e.invoice_date) AS to_rate
      FROM e
      LEFT JOIN units lu ON lu.uom_id = e.uom_id
      LEFT JOIN units cu ON cu.uom_id = e.customs_uom_id),
v AS (SELECT invoice_id, line_no, is_trade, tariff_code, customs_code,
             CASE WHEN is_trade AND customs_uom_id IS NOT NULL
                  THEN CASE WHEN compatible THEN CAST(round(CAST(quantity AS DECIMAL(38, 12)) * line_size / customs_size, 3) AS DECIMAL(18, 3)) END
                  ELSE CAST(0 AS DECIMAL(18, 3)) END AS customs_quantity,
             CASE WHEN is_trade AND customs_uom_id IS NOT NULL
                  THEN CASE WHEN compatible THEN CAST(round(
                      CAST(round(CAST(price_unit AS DECIMAL(38, 12)) * customs_size / line_size, 6) AS DECIMAL(18, 6)) * to_rate / from_rate, 2)
                      AS DECIMAL(18, 2)) END
                  ELSE CAST(0 AS DECIMAL(18, 2)) END AS usd_price,
             CASE WHEN is_trade THEN CAST(round(subtotal * to_rate / from_rate, 2) AS DECIMAL(18, 2))
                  ELSE CAST(0 AS DECIMAL(18, 2)) END AS usd_value
      FROM c)
,
labels AS (SELECT l.invoice_id, l.line_no,
                  string_agg(COALESCE(NULLIF(t.description, ''), t.name), ', ' ORDER BY x.pos) AS tax_labels
           FROM ledger_lines l, unnest(l.tax_ids) WITH ORDINALITY AS x(tax_id, pos)
           JOIN taxes t ON t.tax_id = x.tax_id
           GROUP BY l.invoice_id, l.line_no)
SELECT l.invoice_id, l.line_no,
       CASE WHEN l.description IS NULL OR l.description = '' THEN p.name ELSE l.description END AS description,
       p.sat_code, l.client_item, l.quantity, l.price_unit, l.discount, l.subtotal,
       COALESCE(labels.tax_labels, '') AS tax_labels,
       CASE WHEN v.is_trade THEN p.tariff_code END AS tariff_code,
       CASE WHEN v.is_trade THEN p.brand END AS brand,
       CASE WHEN v.is_trade THEN p.model END AS model,
       CASE WHEN v.is_trade THEN p.serial END AS serial,
       CASE WHEN v.is_trade THEN v.usd_value END AS usd_value
FROM ledger_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN labels ON labels.invoice_id = l.invoice_id AND labels.line_no = l.line_no
LEFT JOIN v ON v.invoice_id = l.invoice_id AND v.line_no = l.line_no
