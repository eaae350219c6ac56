-- Every raw channel value seen, under each of the four channel rules.
WITH v AS (
    SELECT submissionSource AS raw_value FROM receipt_docs
    UNION SELECT submission_source FROM ticket_log
    UNION SELECT submission_type FROM workbook_lines
    UNION SELECT submission_type FROM invoice_log
)
SELECT raw_value,
       CASE WHEN raw_value IN ('EMI') THEN 'EMI' ELSE 'Direct Entry' END AS current_ticket,
       CASE WHEN raw_value IN ('B2B', 'EMI') THEN 'EMI' ELSE 'Direct Entry' END AS current_invoice,
       CASE WHEN raw_value IN ('EMI', 'API') THEN 'EMI' ELSE 'Direct Entry' END AS legacy_ticket,
       CASE WHEN raw_value IN ('B2B', 'EMI', 'API') THEN 'EMI' ELSE 'Direct Entry' END AS legacy_invoice
FROM v
