-- Analytic account of each ledger line from per-company defaults (set accounts kept).
WITH bp AS (SELECT company_id, product_id, min(income_analytic_id) AS inc, min(expense_analytic_id) AS exp
            FROM analytic_defaults WHERE product_id IS NOT NULL GROUP BY 1, 2),
bc AS (SELECT company_id, category_id, min(income_analytic_id) AS inc, min(expense_analytic_id) AS exp
       FROM analytic_defaults WHERE category_id IS NOT NULL GROUP BY 1, 2)
SELECT l.invoice_id, l.line_no,
       CASE WHEN l.product_id IS NOT NULL AND l.analytic_id IS NULL THEN
            CASE WHEN bp.company_id IS NOT NULL THEN
                     CASE WHEN i.type IN ('out_invoice', 'out_refund') THEN bp.inc
                          WHEN i.type IN ('in_invoice', 'in_refund') THEN bp.exp END
                 ELSE CASE WHEN i.type IN ('out_invoice', 'out_refund') THEN bc.inc
                           WHEN i.type IN ('in_invoice', 'in_refund') THEN bc.exp END END
            ELSE l.analytic_id END AS analytic_id
FROM ledger_lines l
LEFT JOIN ledger_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN bp ON bp.company_id = i.company_id AND bp.product_id = l.product_id
LEFT JOIN bc ON bc.company_id = i.company_id AND bc.category_id = p.category_id
