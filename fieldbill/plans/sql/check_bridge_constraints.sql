-- Orphan, length and repeated-pair violations of the bridge.
SELECT id, 'orphan' AS reason FROM ticket_invoice_links l
WHERE NOT EXISTS (SELECT 1 FROM ticket_store t WHERE t.receipt_id = l.receipt_id)
UNION ALL SELECT id, 'length:receipt_id' FROM ticket_invoice_links WHERE length(receipt_id) > 15
UNION ALL SELECT id, 'length:invoice_number' FROM ticket_invoice_links WHERE length(invoice_number) > 40
UNION ALL SELECT id, 'duplicate_pair' FROM ticket_invoice_links l
WHERE EXISTS (SELECT 1 FROM ticket_invoice_links m
              WHERE m.receipt_id = l.receipt_id AND m.invoice_number = l.invoice_number AND m.id < l.id)
