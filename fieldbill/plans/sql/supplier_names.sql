-- Canonical supplier name per supplier id.
WITH latest AS (
SELECT ticket_number, supplier, supplier_duns, ingested_at
FROM ticket_log
QUALIFY row_number() OVER (PARTITION BY ticket_number
                           ORDER BY ingested_at DESC, supplier DESC NULLS LAST, supplier_duns DESC NULLS LAST) = 1
)
SELECT supplier_duns, min(supplier) AS supplier FROM latest GROUP BY 1
