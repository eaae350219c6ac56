-- Typed times and amount per document.
SELECT fetch_id, position,
       CASE WHEN regexp_full_match(submittedDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(submittedDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(submittedDatetime AS TIMESTAMPTZ) ELSE try_cast(submittedDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS submitted_timestamp,
       CASE WHEN regexp_full_match(lastSubmittedDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(lastSubmittedDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(lastSubmittedDatetime AS TIMESTAMPTZ) ELSE try_cast(lastSubmittedDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS last_submitted_timestamp,
       CASE WHEN regexp_full_match(approvedDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(approvedDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(approvedDatetime AS TIMESTAMPTZ) ELSE try_cast(approvedDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS approved_timestamp,
       CASE WHEN regexp_full_match(lastActionDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(lastActionDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(lastActionDatetime AS TIMESTAMPTZ) ELSE try_cast(lastActionDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS last_action_timestamp,
       CASE WHEN regexp_full_match(serviceDateFrom, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(serviceDateFrom, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(serviceDateFrom AS TIMESTAMPTZ) ELSE try_cast(serviceDateFrom AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS service_date_from,
       CASE WHEN regexp_full_match(serviceDateTo, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(serviceDateTo, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(serviceDateTo AS TIMESTAMPTZ) ELSE try_cast(serviceDateTo AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS service_date_to,
       CASE WHEN regexp_full_match(regexp_replace(totalAmount, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?') AND abs(round(try_cast(regexp_replace(regexp_replace(totalAmount, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)(\.\d{1,3})?\d*$', '\1\2') AS DECIMAL(38, 3)), 2)) < 10000000000 THEN CAST(round(try_cast(regexp_replace(regexp_replace(totalAmount, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)(\.\d{1,3})?\d*$', '\1\2') AS DECIMAL(38, 3)), 2) AS DECIMAL(12, 2)) END AS total_amount
FROM (SELECT DISTINCT ON (fetch_id, position) * FROM receipt_docs)
