-- Bridge rows left after deleting repeats of a pair, keeping the lowest id.
SELECT id, receipt_id, invoice_number, created_at
FROM ticket_invoice_links t1
WHERE NOT EXISTS (
    SELECT 1 FROM ticket_invoice_links t2
    WHERE t2.receipt_id = t1.receipt_id AND t2.invoice_number = t1.invoice_number
      AND t2.id < t1.id)
