-- Bridge pairs to add from the documents' invoice lists.
WITH d AS (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs), pairs AS (
    SELECT DISTINCT itemID AS receipt_id, regexp_replace(piece, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS invoice_number
    FROM (SELECT itemID, unnest(string_split(invoiceNumber, ',')) AS piece
          FROM d WHERE itemID IS NOT NULL AND invoiceNumber IS NOT NULL)
), known AS (
    SELECT receipt_id FROM ticket_store
    UNION SELECT itemID FROM d WHERE itemID IS NOT NULL AND (CASE WHEN regexp_full_match(lastActionDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(lastActionDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(lastActionDatetime AS TIMESTAMPTZ) ELSE try_cast(lastActionDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END) IS NOT NULL
)
SELECT p.receipt_id, p.invoice_number FROM pairs p
WHERE p.receipt_id IN (SELECT receipt_id FROM known)
  AND NOT EXISTS (SELECT 1 FROM ticket_invoice_links l
                  WHERE l.receipt_id = p.receipt_id AND l.invoice_number = p.invoice_number)
