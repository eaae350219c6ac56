-- Distinct union of the monthly invoice and ticket report keys.
SELECT supplier, CAST(date_trunc('month', invoice_date AT TIME ZONE 'UTC') AS DATE) AS month,
       submission_type
FROM invoice_store
UNION
SELECT supplier, CAST(date_trunc('month', ticket_created_timestamp AT TIME ZONE 'UTC') AS DATE),
       submission_source
FROM ticket_store
