-- Outgoing line identifier: product code, '{=}', client item, cut to 100 characters.
SELECT l.invoice_id, l.line_no,
       substr(COALESCE(p.code, '') || '{=}' || COALESCE(l.client_item, ''), 1, 100) AS identifier
FROM ledger_lines l LEFT JOIN products p ON p.product_id = l.product_id
