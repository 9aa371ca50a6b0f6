-- Client item numbers copied into their backup where set.
SELECT invoice_id, line_no, client_item, COALESCE(client_item, client_item_backup) AS client_item_backup
FROM ledger_lines
