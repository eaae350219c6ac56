-- NOT NULL and length violations of the conformed document rows.
WITH c AS (
    SELECT f.*, a.created.action AS ticket_created_action, a.created.name AS ticket_created_name,
           a.created.email AS ticket_created_email,
           CASE WHEN d.submissionSource = 'EMI' THEN 'EMI' ELSE 'Direct Entry' END AS submission_source,
           CASE WHEN regexp_full_match(d.lastActionDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(d.lastActionDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(d.lastActionDatetime AS TIMESTAMPTZ) ELSE try_cast(d.lastActionDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS last_action_timestamp
    FROM (
    SELECT d.fetch_id, d.position,
           CASE WHEN len(d.links) > 0 THEN CAST(g.i - 1 AS INTEGER) END AS link_index,
           CASE WHEN len(d.links) > 0 THEN d.links[g.i].href END AS href,
           d.itemID AS receipt_id, d.receiptNumber AS ticket_number, d.status AS ticket_status,
           d.supplierParty.name AS supplier, d.requested_duns AS supplier_duns,
           d.buyerParty.name AS buyer, d.buyerParty.partyDUNS AS buyer_duns,
           d.currencyCode AS currency, d.invoicedStatus AS invoiced_status,
           d.invoiceNumber AS invoice_number, d.receiptType AS receipt_type, d.glCoding AS gl,
           d.afe.number AS afe, d.costCenter.number AS cost_center, d.major.code AS major,
           d.minor.code AS minor
    FROM (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs) d,
         LATERAL (SELECT unnest(generate_series(1, greatest(coalesce(len(d.links), 0), 1))) AS i) g
) f
    JOIN (
    SELECT d.fetch_id, d.position,
           list_filter(list_transform(d.actions, lambda a, i: {'action': a.action, 'seq': a.actionSequence, 'pos': i,
         'time': a.actionDatetime, 'name': a.actionByUserFullName, 'email': a.actionByUserEmailAddress}), lambda a: a.seq = 0 AND a.action IN ('SAVE', 'SUBMIT'))[-1] AS created,
           list_filter(list_transform(d.actions, lambda a, i: {'action': a.action, 'seq': a.actionSequence, 'pos': i,
         'time': a.actionDatetime, 'name': a.actionByUserFullName, 'email': a.actionByUserEmailAddress}), lambda a: a.action = 'CANCEL')[-1] AS cancelled,
           list_sort(list_transform(list_filter(list_transform(d.actions, lambda a, i: {'action': a.action, 'seq': a.actionSequence, 'pos': i,
         'time': a.actionDatetime, 'name': a.actionByUserFullName, 'email': a.actionByUserEmailAddress}), lambda a: a.action = 'DISPUTE'),
                                    lambda a: {'seq': coalesce(a.seq, 0), 'first': -a.pos, 'time': a.time}),
                     'DESC')[1] AS disputed
    FROM (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs) d
) a ON a.fetch_id = f.fetch_id AND a.position = f.position
    JOIN (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs) d ON d.fetch_id = f.fetch_id AND d.position = f.position
)
SELECT fetch_id, position, link_index, 'null:receipt_id' AS reason FROM c WHERE receipt_id IS NULL
UNION ALL SELECT fetch_id, position, link_index, 'null:last_action_timestamp' FROM c WHERE last_action_timestamp IS NULL
UNION ALL SELECT fetch_id, position, link_index, 'length:receipt_id' FROM c WHERE length(receipt_id) > 15
UNION ALL SELECT fetch_id, position, link_index, 'length:ticket_number' FROM c WHERE length(ticket_number) > 40
UNION ALL SELECT fetch_id, position, link_index, 'length:ticket_status' FROM c WHERE length(ticket_status) > 30
UNION ALL SELECT fetch_id, position, link_index, 'length:supplier' FROM c WHERE length(supplier) > 200
UNION ALL SELECT fetch_id, position, link_index, 'length:supplier_duns' FROM c WHERE length(supplier_duns) > 20
UNION ALL SELECT fetch_id, position, link_index, 'length:buyer' FROM c WHERE length(buyer) > 200
UNION ALL SELECT fetch_id, position, link_index, 'length:buyer_duns' FROM c WHERE length(buyer_duns) > 20
UNION ALL SELECT fetch_id, position, link_index, 'length:ticket_created_action' FROM c WHERE length(ticket_created_action) > 30
UNION ALL SELECT fetch_id, position, link_index, 'length:ticket_created_name' FROM c WHERE length(ticket_created_name) > 100
UNION ALL SELECT fetch_id, position, link_index, 'length:ticket_created_email' FROM c WHERE length(ticket_created_email) > 200
UNION ALL SELECT fetch_id, position, link_index, 'length:currency' FROM c WHERE length(currency) > 10
UNION ALL SELECT fetch_id, position, link_index, 'length:receipt_type' FROM c WHERE length(receipt_type) > 30
UNION ALL SELECT fetch_id, position, link_index, 'length:invoiced_status' FROM c WHERE length(invoiced_status) > 40
UNION ALL SELECT fetch_id, position, link_index, 'length:invoice_number' FROM c WHERE length(invoice_number) > 250
UNION ALL SELECT fetch_id, position, link_index, 'length:submission_source' FROM c WHERE length(submission_source) > 30
UNION ALL SELECT fetch_id, position, link_index, 'length:afe' FROM c WHERE length(afe) > 30
UNION ALL SELECT fetch_id, position, link_index, 'length:cost_center' FROM c WHERE length(cost_center) > 30
UNION ALL SELECT fetch_id, position, link_index, 'length:major' FROM c WHERE length(major) > 20
UNION ALL SELECT fetch_id, position, link_index, 'length:minor' FROM c WHERE length(minor) > 20
UNION ALL SELECT fetch_id, position, link_index, 'length:gl' FROM c WHERE length(gl) > 40
UNION ALL SELECT fetch_id, position, link_index, 'length:href' FROM c WHERE length(href) > 200
