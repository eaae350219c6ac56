-- Every rejected input: broken archive files, incomplete workbooks, unmergeable documents.
SELECT 'receipt_archive' AS source, file_name AS unit,
       CASE WHEN payload IS NULL THEN 'missing payload'
            ELSE 'payload is not a valid JSON array' END AS error,
       payload
FROM receipt_archive
WHERE payload IS NULL
   OR (NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
       AND trim(payload) <> 'null')
UNION ALL
SELECT 'workbooks', file_name,
       'missing sheet: ' || concat_ws(', ', CASE WHEN NOT has_criteria_sheet THEN 'Search Criteria' END,
                                      CASE WHEN NOT has_results_sheet THEN 'Results' END),
       NULL
FROM workbooks WHERE NOT (has_criteria_sheet AND has_results_sheet)
UNION ALL
SELECT DISTINCT 'receipt_docs', CAST(fetch_id AS VARCHAR) || ':' || CAST(position AS VARCHAR),
       CASE WHEN itemID IS NULL THEN 'null:receipt_id'
            ELSE 'unparsable:last_action_timestamp' END,
       NULL
FROM receipt_docs
WHERE itemID IS NULL OR (CASE WHEN regexp_full_match(lastActionDatetime, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN CASE WHEN regexp_matches(lastActionDatetime, '(Z|[+-]\d{2}:\d{2})$') THEN try_cast(lastActionDatetime AS TIMESTAMPTZ) ELSE try_cast(lastActionDatetime AS TIMESTAMP) AT TIME ZONE 'UTC' END END) IS NULL
