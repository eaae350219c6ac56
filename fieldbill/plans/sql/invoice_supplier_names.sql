-- Canonical supplier name per supplier id over latest invoice statuses.
WITH latest AS (
SELECT invoice_number, supplier, supplier_duns, status, ingested_at
FROM invoice_log
QUALIFY row_number() OVER (PARTITION BY invoice_number, status
                           ORDER BY ingested_at DESC, supplier DESC NULLS LAST, supplier_duns DESC NULLS LAST) = 1
)
SELECT supplier_duns, min(supplier) AS supplier FROM latest GROUP BY 1
