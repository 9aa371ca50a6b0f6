-- Foreign tax id and fiscal residence of export invoices' receivers.
SELECT i.invoice_id, i.partner_id,
       CASE WHEN regexp_replace(p.vat, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(p.vat, '^\s+|\s+$', '', 'g') END
           AS num_reg_id_trib,
       CASE WHEN p.country_code <> 'MEX' THEN p.country_code END AS residencia_fiscal
FROM ledger_invoices i LEFT JOIN partners p ON p.partner_id = i.partner_id
WHERE i.is_trade
