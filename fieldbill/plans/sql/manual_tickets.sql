-- Tickets entered through the manual channel.
SELECT receipt_id, supplier, buyer, submission_source, ticket_created_timestamp, total_amount
FROM ticket_store
WHERE submission_source <> 'EMI'
