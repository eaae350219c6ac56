-- ticket_turnaround_by_pair with canonical names from the latest logged tickets.
WITH latest AS (
SELECT ticket_number, supplier, supplier_duns, buyer, buyer_duns, submitted_timestamp, last_submitted_timestamp, approved_timestamp, service_date_to, total_amount, submission_source, ingested_at
FROM ticket_log
QUALIFY row_number() OVER (PARTITION BY ticket_number
                           ORDER BY ingested_at DESC, supplier DESC NULLS LAST, supplier_duns DESC NULLS LAST, buyer DESC NULLS LAST, buyer_duns DESC NULLS LAST, submitted_timestamp DESC NULLS LAST, last_submitted_timestamp DESC NULLS LAST, approved_timestamp DESC NULLS LAST, service_date_to DESC NULLS LAST, total_amount DESC NULLS LAST, submission_source DESC NULLS LAST) = 1
), r AS (
    SELECT supplier_duns, buyer_duns,
           CASE WHEN submission_source IN ('EMI', 'API') THEN 'EMI' ELSE 'Direct Entry' END
               AS submission_source_group,
           CAST(date_trunc('month', submitted_timestamp AT TIME ZONE 'UTC') AS DATE) AS activity_month,
           total_amount,
           date_sub('day', last_submitted_timestamp AT TIME ZONE 'UTC', approved_timestamp AT TIME ZONE 'UTC') AS approval,
           date_sub('day', service_date_to AT TIME ZONE 'UTC', submitted_timestamp AT TIME ZONE 'UTC') AS lag
    FROM latest
), rep AS (
SELECT supplier_duns, buyer_duns, submission_source_group,
       CAST(count(*) AS BIGINT) AS ticket_count,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_amount,
       avg(approval) AS avg_approval_days,
       avg(lag) AS avg_submission_lag_days
FROM r
GROUP BY supplier_duns, buyer_duns, submission_source_group
)
SELECT rep.*, sn.supplier, bn.buyer
FROM rep
LEFT JOIN (SELECT supplier_duns, min(supplier) AS supplier FROM latest GROUP BY 1) sn ON rep.supplier_duns = sn.supplier_duns
LEFT JOIN (SELECT buyer_duns, min(buyer) AS buyer FROM latest GROUP BY 1) bn ON rep.buyer_duns = bn.buyer_duns
