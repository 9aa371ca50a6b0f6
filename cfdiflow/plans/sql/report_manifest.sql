-- Printed file name of every invoice.
SELECT invoice_id,
       CASE WHEN edi_required AND xml_name IS NOT NULL THEN
                CASE WHEN lower(xml_name) LIKE '%.xml' THEN substr(xml_name, 1, length(xml_name) - 4) || '.pdf'
                     ELSE xml_name || '.pdf' END
            WHEN state IN ('open', 'paid') THEN 'INV' || replace(COALESCE(number, ''), '/', '') || '.pdf'
       END AS file_name
FROM ledger_invoices
