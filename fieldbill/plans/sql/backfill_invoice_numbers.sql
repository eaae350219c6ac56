-- Stored tickets whose invoice number the latest archived document overwrites.
WITH docs AS (
    SELECT a.file_name,
           CAST(e.i - 1 AS INTEGER) AS position,
           regexp_extract(a.file_name, '^(.*)-(\d{8})-(\d{6})\.json$', 1) AS supplier_duns,
           strptime(regexp_extract(a.file_name, '^(.*)-(\d{8})-(\d{6})\.json$', 2) ||
                    regexp_extract(a.file_name, '^(.*)-(\d{8})-(\d{6})\.json$', 3), '%Y%m%d%H%M%S') AS file_time,
           json_extract_string(a.payload, '$[' || (e.i - 1) || '].itemID') AS receipt_id,
           json_extract_string(a.payload, '$[' || (e.i - 1) || '].invoiceNumber') AS invoice_number,
           json_extract_string(a.payload, '$[' || (e.i - 1) || '].lastActionDatetime') AS last_action_text
    FROM receipt_archive a,
         LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(a.payload) AS BIGINT))) AS i) e
    WHERE CASE WHEN json_valid(a.payload) THEN json_type(a.payload) = 'ARRAY' ELSE false END
), latest AS (
    SELECT receipt_id, invoice_number FROM docs
    WHERE receipt_id IS NOT NULL AND invoice_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY file_time DESC, position DESC, file_name DESC) = 1
)
SELECT t.receipt_id, l.invoice_number, t.invoice_number AS old_invoice_number
FROM ticket_store t JOIN latest l ON t.receipt_id = l.receipt_id
