-- Bridge rows repeating a (receipt, invoice number) pair already present.
SELECT CAST(sum(n - 1) AS BIGINT) AS surplus
FROM (SELECT count(*) AS n FROM ticket_invoice_links
      GROUP BY receipt_id, invoice_number HAVING count(*) > 1)
