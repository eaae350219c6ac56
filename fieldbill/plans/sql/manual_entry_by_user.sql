-- Manual tickets per supplier, quarter and creator.
SELECT supplier,
       CAST(date_trunc('quarter', ticket_created_timestamp AT TIME ZONE 'UTC') AS DATE) AS quarter,
       ticket_created_name, CAST(count(ticket_created_name) AS BIGINT) AS cn,
       ticket_created_email, CAST(count(ticket_created_email) AS BIGINT) AS ce
FROM ticket_store
WHERE submission_source <> 'EMI'
GROUP BY 1, 2, 3, 5
