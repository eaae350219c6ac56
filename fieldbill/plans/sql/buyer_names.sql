-- Canonical buyer name per buyer id.
WITH latest AS (
SELECT ticket_number, buyer, buyer_duns, ingested_at
FROM ticket_log
QUALIFY row_number() OVER (PARTITION BY ticket_number
                           ORDER BY ingested_at DESC, buyer DESC NULLS LAST, buyer_duns DESC NULLS LAST) = 1
)
SELECT buyer_duns, min(buyer) AS buyer FROM latest GROUP BY 1
