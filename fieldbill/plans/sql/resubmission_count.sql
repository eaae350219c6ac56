-- Surplus repeats of ticket numbers.
SELECT CAST(sum(n - 1) AS BIGINT) AS surplus
FROM (SELECT count(*) AS n FROM ticket_store GROUP BY ticket_number HAVING count(*) > 1)
