-- Line taxes per invoice and tax group, with money text.
WITH e AS (SELECT invoice_id, subtotal, tax_ids[position] AS tax_id
           FROM (SELECT invoice_id, subtotal, tax_ids, generate_subscripts(tax_ids, 1) AS position
                 FROM ledger_lines WHERE tax_ids IS NOT NULL)),
g AS (SELECT e.invoice_id, t.group_id, min(t.group_name) AS group_name, min(t.group_sequence) AS group_sequence,
             CAST(sum(round(e.subtotal * t.rate * 0.01, 2)) AS DECIMAL(18, 2)) AS amount,
             CAST(sum(e.subtotal) AS DECIMAL(18, 2)) AS base
      FROM e JOIN taxes t ON t.tax_id = e.tax_id GROUP BY 1, 2),
s AS (SELECT code, arg_min(symbol, currency_id) AS symbol FROM currencies GROUP BY 1)
SELECT g.invoice_id, g.group_id, g.group_name,
       CAST(row_number() OVER (PARTITION BY g.invoice_id ORDER BY g.group_sequence, g.group_id) AS INTEGER) AS position,
       g.amount, g.base,
       COALESCE(s.symbol, '') || ' ' || format('{:,.2f}', g.amount) AS amount_text,
       COALESCE(s.symbol, '') || ' ' || format('{:,.2f}', g.base) AS base_text
FROM g LEFT JOIN ledger_invoices i ON i.invoice_id = g.invoice_id LEFT JOIN s ON s.code = i.currency_code
