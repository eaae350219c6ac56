-- Bridge pairs seen exactly once; NULL when there are none.
SELECT CAST(sum(1) AS BIGINT) AS singles
FROM (SELECT count(*) AS n FROM ticket_invoice_links
      GROUP BY receipt_id, invoice_number HAVING count(*) = 1)
