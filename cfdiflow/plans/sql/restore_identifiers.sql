-- Client item numbers restored from a non-null backup.
SELECT invoice_id, line_no, COALESCE(client_item_backup, client_item) AS client_item, client_item_backup
FROM ledger_lines
