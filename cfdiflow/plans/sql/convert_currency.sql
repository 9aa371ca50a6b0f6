-- Each ledger invoice's total (sum of line subtotals) in USD at its
-- company's latest rates on or before the invoice date (units per MXN).
WITH r AS (SELECT DISTINCT company_id, currency_code, rate_date, rate FROM fx_rates),
a AS (SELECT invoice_id, sum(subtotal) AS amount FROM ledger_lines GROUP BY 1),
i AS (SELECT i.invoice_id, i.company_id, i.currency_code, i.invoice_date,
             CAST(COALESCE(a.amount, 0) AS DECIMAL(18, 2)) AS amount
      FROM ledger_invoices i LEFT JOIN a ON a.invoice_id = i.invoice_id),
x AS (SELECT i.*,
             (SELECT arg_max(r.rate, r.rate_date) FROM r WHERE r.company_id = i.company_id
                 AND r.currency_code = i.currency_code AND r.rate_date <= i.invoice_date) AS from_rate,
             (SELECT arg_max(r.rate, r.rate_date) FROM r WHERE r.company_id = i.company_id
                 AND r.currency_code = 'USD' AND r.rate_date <= i.invoice_date) AS to_rate
      FROM i)
SELECT invoice_id, currency_code, amount,
       CAST(round(amount * to_rate / from_rate,
                  COALESCE((SELECT arg_min(decimals, currency_id) FROM currencies WHERE code = 'USD'), 2))
            AS DECIMAL(18, 2)) AS amount_target,
       CASE WHEN currency_code <> 'MXN' THEN CAST(round(1 / from_rate, 6) AS DECIMAL(18, 6)) END AS mxn_rate
FROM x
