-- Every ticket whose number occurs more than once, NULL numbers as one group.
SELECT receipt_id, ticket_number, supplier, ticket_created_timestamp,
       CAST(count(*) OVER (PARTITION BY ticket_number) AS BIGINT) AS cnt,
       CAST(row_number() OVER (PARTITION BY ticket_number
                               ORDER BY ticket_created_timestamp ASC NULLS FIRST, receipt_id)
            AS INTEGER) AS created_order
FROM ticket_store
QUALIFY count(*) OVER (PARTITION BY ticket_number) > 1
