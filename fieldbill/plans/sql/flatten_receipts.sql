-- Receipt documents flattened to ticket text columns, one row per link.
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
