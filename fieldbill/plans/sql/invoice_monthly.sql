-- Invoices per supplier, month of invoice date and channel.
SELECT supplier,
       CAST(date_trunc('month', invoice_date AT TIME ZONE 'UTC') AS DATE) AS month,
       submission_type,
       CAST(count(*) AS BIGINT) AS invoice_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS invoice_amount
FROM invoice_store
GROUP BY 1, 2, 3
