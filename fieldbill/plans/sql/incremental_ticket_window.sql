-- Documents last acted on in the 7 days up to the latest last-action date.
WITH r AS (
    SELECT fetch_id, position, itemID, CASE WHEN regexp_full_match(lastActionDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(lastActionDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(lastActionDatetime AS TIMESTAMPTZ) ELSE try_cast(lastActionDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS last_action_timestamp
    FROM receipt_docs
), b AS (SELECT max(CAST(last_action_timestamp AT TIME ZONE 'UTC' AS DATE)) AS as_of FROM r)
SELECT fetch_id, position, itemID, last_action_timestamp FROM r, b
WHERE CAST(last_action_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN b.as_of - 7 AND b.as_of
