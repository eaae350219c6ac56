-- The ticket table rebuilt from the log; ties on ingest time ordered by the row's values.
WITH u AS (
    SELECT * REPLACE (CASE WHEN submission_source = 'EMI' THEN 'EMI' ELSE 'Direct Entry' END
                      AS submission_source)
    FROM ticket_log WHERE receipt_id IS NOT NULL AND last_action_timestamp IS NOT NULL
), f AS (
    SELECT * FROM u QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY ingested_at, receipt_id ASC NULLS FIRST, ticket_number ASC NULLS FIRST, ticket_status ASC NULLS FIRST, supplier ASC NULLS FIRST, supplier_duns ASC NULLS FIRST, buyer ASC NULLS FIRST, buyer_duns ASC NULLS FIRST, submitted_timestamp ASC NULLS FIRST, last_submitted_timestamp ASC NULLS FIRST, approved_timestamp ASC NULLS FIRST, cancelled_timestamp ASC NULLS FIRST, last_disputed_timestamp ASC NULLS FIRST, ticket_created_timestamp ASC NULLS FIRST, ticket_created_action ASC NULLS FIRST, ticket_created_name ASC NULLS FIRST, ticket_created_email ASC NULLS FIRST, last_action_timestamp ASC NULLS FIRST, service_date_from ASC NULLS FIRST, service_date_to ASC NULLS FIRST, total_amount ASC NULLS FIRST, currency ASC NULLS FIRST, receipt_type ASC NULLS FIRST, invoiced_status ASC NULLS FIRST, invoice_number ASC NULLS FIRST, submission_source ASC NULLS FIRST, afe ASC NULLS FIRST, cost_center ASC NULLS FIRST, major ASC NULLS FIRST, minor ASC NULLS FIRST, gl ASC NULLS FIRST, href ASC NULLS FIRST) = 1
), w AS (
    SELECT * FROM u QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY last_action_timestamp DESC, ingested_at, receipt_id ASC NULLS FIRST, ticket_number ASC NULLS FIRST, ticket_status ASC NULLS FIRST, supplier ASC NULLS FIRST, supplier_duns ASC NULLS FIRST, buyer ASC NULLS FIRST, buyer_duns ASC NULLS FIRST, submitted_timestamp ASC NULLS FIRST, last_submitted_timestamp ASC NULLS FIRST, approved_timestamp ASC NULLS FIRST, cancelled_timestamp ASC NULLS FIRST, last_disputed_timestamp ASC NULLS FIRST, ticket_created_timestamp ASC NULLS FIRST, ticket_created_action ASC NULLS FIRST, ticket_created_name ASC NULLS FIRST, ticket_created_email ASC NULLS FIRST, last_action_timestamp ASC NULLS FIRST, service_date_from ASC NULLS FIRST, service_date_to ASC NULLS FIRST, total_amount ASC NULLS FIRST, currency ASC NULLS FIRST, receipt_type ASC NULLS FIRST, invoiced_status ASC NULLS FIRST, invoice_number ASC NULLS FIRST, submission_source ASC NULLS FIRST, afe ASC NULLS FIRST, cost_center ASC NULLS FIRST, major ASC NULLS FIRST, minor ASC NULLS FIRST, gl ASC NULLS FIRST, href ASC NULLS FIRST) = 1
)
SELECT f.receipt_id, f.ticket_number, w.ticket_status, f.supplier, f.supplier_duns, f.buyer, f.buyer_duns, w.submitted_timestamp, w.last_submitted_timestamp, w.approved_timestamp, w.cancelled_timestamp, w.last_disputed_timestamp, f.ticket_created_timestamp, f.ticket_created_action, f.ticket_created_name, f.ticket_created_email, w.last_action_timestamp, w.service_date_from, w.service_date_to, w.total_amount, w.currency, w.receipt_type, w.invoiced_status, w.invoice_number, f.submission_source, w.afe, w.cost_center, w.major, w.minor, w.gl, f.href, f.ingested_at FROM f JOIN w ON f.receipt_id = w.receipt_id
