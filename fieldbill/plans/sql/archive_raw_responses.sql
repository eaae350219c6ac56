-- One archive file per fetch: name, supplier, time and document count.
SELECT fetch_id,
       requested_duns || '-' || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d-%H%M%S') || '.json' AS file_name,
       requested_duns AS supplier_duns, fetched_at,
       CAST(count(DISTINCT position) AS BIGINT) AS document_count
FROM receipt_docs
GROUP BY fetch_id, requested_duns, fetched_at
