-- Buyer addenda values of customer invoices whose partner, or else its parent, selects one.
SELECT i.invoice_id, COALESCE(p.addenda, pp.addenda) AS addenda, p.plant, 'I' AS fiscal_doc,
       p.ref AS company_code, p.name AS company_name, i.currency_code AS currency,
       CAST(NULL AS VARCHAR) AS supp_code, i.purchase_order, replace(i.number, '/', '') AS delivery_note
FROM ledger_invoices i
LEFT JOIN partners p ON p.partner_id = i.partner_id
LEFT JOIN partners pp ON pp.partner_id = p.parent_id
WHERE i.type IN ('out_invoice', 'out_refund') AND COALESCE(p.addenda, pp.addenda) IS NOT NULL
