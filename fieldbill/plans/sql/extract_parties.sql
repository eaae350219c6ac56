-- Supplier and buyer ids with names from the documents, suppliers first.
WITH d AS (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs), p AS (
    SELECT requested_duns AS duns, supplierParty.name AS name, 0 AS role, fetched_at, fetch_id, position FROM d
    UNION ALL
    SELECT buyerParty.partyDUNS, buyerParty.name, 1, fetched_at, fetch_id, position FROM d
)
SELECT duns, name, CASE WHEN role = 0 THEN 'supplier' ELSE 'buyer' END AS party_type
FROM p WHERE duns IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY duns ORDER BY role, fetched_at, fetch_id, position, name) = 1
