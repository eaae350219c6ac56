-- Manual tickets per supplier, half-year and buyer.
SELECT supplier,
       make_date(year(ticket_created_timestamp AT TIME ZONE 'UTC'),
                 CASE WHEN month(ticket_created_timestamp AT TIME ZONE 'UTC') <= 6 THEN 1 ELSE 7 END,
                 1) AS semiannual,
       buyer,
       CAST(count(*) AS BIGINT) AS ticket_count,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS ticket_amount
FROM ticket_store
WHERE submission_source <> 'EMI'
GROUP BY 1, 2, 3
