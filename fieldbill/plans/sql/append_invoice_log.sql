-- Normalised workbook rows with the raw submission type, as appended to the log.
SELECT file_id, row_no, invoice_number, supplier, buyer, supplier_duns, status_date, amount,
       raw_type AS submission_type
FROM (
    SELECT r.file_id, r.row_no, r.invoice_no AS invoice_number, r.supplier,
           CASE WHEN (r.buyer IS NULL OR regexp_replace(r.buyer, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') THEN 'UNKNOWN_BUYER' ELSE r.buyer END AS buyer,
           s.duns AS supplier_duns, b.duns AS buyer_duns,
           CASE WHEN regexp_full_match(r.status_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(r.status_date AS TIMESTAMP) AT TIME ZONE 'UTC' WHEN regexp_full_match(r.status_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2} (AM|PM)') THEN try_strptime(r.status_date, '%m/%d/%Y %I:%M %p') AT TIME ZONE 'UTC' END AS status_date, CASE WHEN regexp_full_match(regexp_replace(r.amount, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?') AND abs(round(try_cast(regexp_replace(regexp_replace(r.amount, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)(\.\d{1,3})?\d*$', '\1\2') AS DECIMAL(38, 3)), 2)) < 10000000000 THEN CAST(round(try_cast(regexp_replace(regexp_replace(r.amount, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)(\.\d{1,3})?\d*$', '\1\2') AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END AS amount,
           r.status, r.current_owner, r.doc_type AS invoice_type, r.submission_type AS raw_type
    FROM (
    SELECT l.file_id, l.row_no, regexp_replace(w.criteria_supplier, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS supplier,
           l.invoice_no, l.invoice_date, l.status, l.status_date, l.current_owner, l.amount,
           l.buyer, l.doc_type, l.submission_type, w.uploaded_at
    FROM workbook_lines l JOIN workbooks w ON l.file_id = w.file_id
    WHERE w.has_criteria_sheet AND w.has_results_sheet AND NOT (w.criteria_supplier IS NULL OR regexp_replace(w.criteria_supplier, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '')
) r
    LEFT JOIN (SELECT name, max(duns) AS duns FROM party_registry WHERE name IS NOT NULL GROUP BY name) s ON r.supplier = s.name
    LEFT JOIN (SELECT name, max(duns) AS duns FROM party_registry WHERE name IS NOT NULL GROUP BY name) b ON NOT (r.buyer IS NULL OR regexp_replace(r.buyer, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = '') AND regexp_replace(r.buyer, '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') = b.name
)
