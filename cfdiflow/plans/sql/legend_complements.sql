-- Fiscal legends of each invoice, in array order.
SELECT invoice_id, CAST(position AS INTEGER) AS position, '1.0' AS version,
       legends[position]['provision'] AS disposicion_fiscal, legends[position]['rule'] AS norma,
       legends[position]['text'] AS texto_leyenda
FROM (SELECT invoice_id, legends, generate_subscripts(legends, 1) AS position
      FROM ledger_invoices WHERE legends IS NOT NULL)
