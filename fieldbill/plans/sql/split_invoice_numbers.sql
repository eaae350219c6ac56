-- Distinct (receipt, invoice number) pairs from the stored tickets' lists.
SELECT DISTINCT receipt_id, regexp_replace(piece, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS invoice_number
FROM (SELECT receipt_id, unnest(string_split(invoice_number, ',')) AS piece
      FROM ticket_store WHERE invoice_number IS NOT NULL)
