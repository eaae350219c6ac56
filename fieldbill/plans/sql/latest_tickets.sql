-- The most recently ingested logged version per ticket number;
-- ties on ingest time are broken by the remaining columns, greatest first.
SELECT receipt_id, ticket_number, ticket_status, supplier, supplier_duns, buyer, buyer_duns, submitted_timestamp, last_submitted_timestamp, approved_timestamp, cancelled_timestamp, last_disputed_timestamp, ticket_created_timestamp, ticket_created_action, ticket_created_name, ticket_created_email, last_action_timestamp, service_date_from, service_date_to, total_amount, currency, receipt_type, invoiced_status, invoice_number, submission_source, afe, cost_center, major, minor, gl, href, ingested_at
FROM ticket_log
QUALIFY row_number() OVER (PARTITION BY ticket_number
                           ORDER BY ingested_at DESC, receipt_id DESC NULLS LAST, ticket_status DESC NULLS LAST, supplier DESC NULLS LAST, supplier_duns DESC NULLS LAST, buyer DESC NULLS LAST, buyer_duns DESC NULLS LAST, submitted_timestamp DESC NULLS LAST, last_submitted_timestamp DESC NULLS LAST, approved_timestamp DESC NULLS LAST, cancelled_timestamp DESC NULLS LAST, last_disputed_timestamp DESC NULLS LAST, ticket_created_timestamp DESC NULLS LAST, ticket_created_action DESC NULLS LAST, ticket_created_name DESC NULLS LAST, ticket_created_email DESC NULLS LAST, last_action_timestamp DESC NULLS LAST, service_date_from DESC NULLS LAST, service_date_to DESC NULLS LAST, total_amount DESC NULLS LAST, currency DESC NULLS LAST, receipt_type DESC NULLS LAST, invoiced_status DESC NULLS LAST, invoice_number DESC NULLS LAST, submission_source DESC NULLS LAST, afe DESC NULLS LAST, cost_center DESC NULLS LAST, major DESC NULLS LAST, minor DESC NULLS LAST, gl DESC NULLS LAST, href DESC NULLS LAST) = 1
