-- Each line tax as printed.
WITH e AS (SELECT invoice_id, line_no, subtotal, tax_ids[position] AS tax_id, position
           FROM (SELECT invoice_id, line_no, subtotal, tax_ids, generate_subscripts(tax_ids, 1) AS position
                 FROM ledger_lines WHERE tax_ids IS NOT NULL))
SELECT e.invoice_id, e.line_no, CAST(e.position AS INTEGER) AS position, e.tax_id,
       CASE WHEN t.rate >= 0 THEN 'transfer' ELSE 'withholding' END AS kind,
       CASE t.tags[1] WHEN 'ISR' THEN '001' WHEN 'IVA' THEN '002' WHEN 'IEPS' THEN '003' END AS tax_code,
       t.factor_type, CAST(e.subtotal AS DECIMAL(18, 2)) AS base,
       CASE WHEN t.factor_type = 'Exento' THEN NULL ELSE CAST(round(abs(t.rate * 0.01), 6) AS DECIMAL(18, 6)) END AS rate_abs,
       CASE WHEN t.factor_type = 'Exento' THEN NULL
            ELSE CAST(round(abs(t.rate * 0.01 * e.subtotal), 2) AS DECIMAL(18, 2)) END AS amount
FROM e JOIN taxes t ON t.tax_id = e.tax_id
