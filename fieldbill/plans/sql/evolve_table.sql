-- The legacy log and the current rows read under the current table schema.
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS created_at, CAST(NULL AS TIMESTAMPTZ) AS last_updated
FROM ticket_log
UNION ALL
SELECT * FROM ticket_store
