-- The most recently ingested logged row per invoice number and status;
-- ties on ingest time are broken by the remaining columns, greatest first.
SELECT invoice_number, supplier, supplier_duns, buyer, buyer_duns, invoice_date, status, status_date, current_owner, amount, invoice_type, submission_type, ingested_at
FROM invoice_log
QUALIFY row_number() OVER (PARTITION BY invoice_number, status
                           ORDER BY ingested_at DESC, supplier DESC NULLS LAST, supplier_duns DESC NULLS LAST, buyer DESC NULLS LAST, buyer_duns DESC NULLS LAST, invoice_date DESC NULLS LAST, status_date DESC NULLS LAST, current_owner DESC NULLS LAST, amount DESC NULLS LAST, invoice_type DESC NULLS LAST, submission_type DESC NULLS LAST) = 1
