-- Supplier and buyer ids of workbook rows by exact registered name.
SELECT r.file_id, r.row_no, r.supplier, s.duns AS supplier_duns, r.buyer, b.duns AS buyer_duns
FROM (
    SELECT l.file_id, l.row_no, regexp_replace(w.criteria_supplier, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS supplier,
           l.invoice_no, l.invoice_date, l.status, l.status_date, l.current_owner, l.amount,
           l.buyer, l.doc_type, l.submission_type, w.uploaded_at
    FROM workbook_lines l JOIN workbooks w ON l.file_id = w.file_id
    WHERE w.has_criteria_sheet AND w.has_results_sheet AND NOT (w.criteria_supplier IS NULL OR regexp_replace(w.criteria_supplier, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '')
) r
LEFT JOIN (SELECT name, max(duns) AS duns FROM party_registry WHERE name IS NOT NULL GROUP BY name) s ON r.supplier = s.name
LEFT JOIN (SELECT name, max(duns) AS duns FROM party_registry WHERE name IS NOT NULL GROUP BY name) b ON NOT (r.buyer IS NULL OR regexp_replace(r.buyer, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') AND regexp_replace(r.buyer, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = b.name
