-- Typed dates and amount of every workbook line.
SELECT file_id, row_no, CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(invoice_date AS TIMESTAMP) AT TIME ZONE 'UTC' WHEN regexp_full_match(invoice_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2} (AM|PM)') THEN try_strptime(invoice_date, '%m/%d/%Y %I:%M %p') AT TIME ZONE 'UTC' END AS invoice_date, CASE WHEN regexp_full_match(status_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(status_date AS TIMESTAMP) AT TIME ZONE 'UTC' WHEN regexp_full_match(status_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2} (AM|PM)') THEN try_strptime(status_date, '%m/%d/%Y %I:%M %p') AT TIME ZONE 'UTC' END AS status_date,
       CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?') AND abs(round(try_cast(regexp_replace(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)(\.\d{1,3})?\d*$', '\1\2') AS DECIMAL(38, 3)), 2)) < 10000000000 THEN CAST(round(try_cast(regexp_replace(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)(\.\d{1,3})?\d*$', '\1\2') AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END AS amount
FROM workbook_lines
