-- Conformed document rows with the raw channel, repeats kept, as appended to the log.
SELECT d.fetch_id, d.position, d.itemID AS receipt_id,
       CASE WHEN len(d.links) > 0 THEN d.links[g.i].href END AS href,
       d.submissionSource AS submission_source,
       CASE WHEN regexp_full_match(d.lastActionDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(d.lastActionDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(d.lastActionDatetime AS TIMESTAMPTZ) ELSE try_cast(d.lastActionDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS last_action_timestamp
FROM receipt_docs d,
     LATERAL (SELECT unnest(generate_series(1, greatest(coalesce(len(d.links), 0), 1))) AS i) g
