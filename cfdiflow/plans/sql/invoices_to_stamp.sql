-- Invoices that need an electronic document and have no XML yet.
SELECT invoice_id, type, state, number
FROM ledger_invoices
WHERE edi_required AND (xml_name IS NULL OR xml_name = '')
