-- Workbook rows renamed to invoice columns, blank buyers replaced.
SELECT file_id, row_no, invoice_no AS invoice_number, supplier,
       CASE WHEN (buyer IS NULL OR regexp_replace(buyer, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') THEN 'UNKNOWN_BUYER' ELSE buyer END AS buyer,
       invoice_date, status, status_date, current_owner, amount, doc_type AS invoice_type,
       CASE WHEN submission_type IN ('B2B', 'EMI') THEN 'EMI' ELSE 'Direct Entry' END AS submission_type
FROM (
    SELECT l.file_id, l.row_no, regexp_replace(w.criteria_supplier, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS supplier,
           l.invoice_no, l.invoice_date, l.status, l.status_date, l.current_owner, l.amount,
           l.buyer, l.doc_type, l.submission_type, w.uploaded_at
    FROM workbook_lines l JOIN workbooks w ON l.file_id = w.file_id
    WHERE w.has_criteria_sheet AND w.has_results_sheet AND NOT (w.criteria_supplier IS NULL OR regexp_replace(w.criteria_supplier, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '')
)
