-- Income and expense per company, analytic account and month, in the company's
-- currency, from the lines of open and paid invoices.
WITH bp AS (SELECT company_id, product_id, min(income_analytic_id) AS inc, min(expense_analytic_id) AS exp
            FROM analytic_defaults WHERE product_id IS NOT NULL GROUP BY 1, 2),
bc AS (SELECT company_id, category_id, min(income_analytic_id) AS inc, min(expense_analytic_id) AS exp
       FROM analytic_defaults WHERE category_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT DISTINCT company_id, currency_code, rate_date, rate FROM fx_rates),
i AS (SELECT i.invoice_id, i.company_id, i.type, i.invoice_date, i.currency_code, c.currency_code AS own,
             (SELECT arg_max(r.rate, r.rate_date) FROM r WHERE r.company_id = i.company_id
                 AND r.currency_code = i.currency_code AND r.rate_date <= i.invoice_date) AS from_rate,
             (SELECT arg_max(r.rate, r.rate_date) FROM r WHERE r.company_id = i.company_id
                 AND r.currency_code = c.currency_code AND r.rate_date <= i.invoice_date) AS to_rate
      FROM ledger_invoices i LEFT JOIN companies c ON c.company_id = i.company_id
      WHERE i.state IN ('open', 'paid')),
l AS (SELECT i.company_id, i.type, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
             CASE WHEN l.product_id IS NULL OR l.analytic_id IS NOT NULL THEN l.analytic_id
                  WHEN i.type LIKE 'out%' THEN CASE WHEN bp.company_id IS NOT NULL THEN bp.inc ELSE bc.inc END
                  ELSE CASE WHEN bp.company_id IS NOT NULL THEN bp.exp ELSE bc.exp END END AS analytic_id,
             CASE WHEN i.currency_code = i.own THEN l.subtotal
                  ELSE CAST(round(l.subtotal * i.to_rate / i.from_rate, 2) AS DECIMAL(18, 2)) END AS amount
      FROM ledger_lines l
      JOIN i ON i.invoice_id = l.invoice_id
      LEFT JOIN products p ON p.product_id = l.product_id
      LEFT JOIN bp ON bp.company_id = i.company_id AND bp.product_id = l.product_id
      LEFT JOIN bc ON bc.company_id = i.company_id AND bc.category_id = p.category_id),
s AS (SELECT company_id, analytic_id, month,
             COALESCE(sum(CASE type WHEN 'out_invoice' THEN amount WHEN 'out_refund' THEN -amount END), 0) AS income,
             COALESCE(sum(CASE type WHEN 'in_invoice' THEN amount WHEN 'in_refund' THEN -amount END), 0) AS expense,
             count(*) AS lines, count(*) FILTER (WHERE amount IS NULL) AS unconverted
      FROM l GROUP BY 1, 2, 3)
SELECT company_id, analytic_id, month, CAST(income AS DECIMAL(18, 2)) AS income, CAST(expense AS DECIMAL(18, 2)) AS expense,
       CAST(income - expense AS DECIMAL(18, 2)) AS balance, lines, unconverted
FROM s
