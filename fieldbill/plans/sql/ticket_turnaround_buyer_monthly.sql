-- Legacy ticket turnaround per buyer_duns and channel and month.
WITH latest AS (
SELECT ticket_number, buyer_duns, submitted_timestamp, last_submitted_timestamp, approved_timestamp, service_date_to, total_amount, submission_source, ingested_at
FROM ticket_log
QUALIFY row_number() OVER (PARTITION BY ticket_number
                           ORDER BY ingested_at DESC, buyer_duns DESC NULLS LAST, submitted_timestamp DESC NULLS LAST, last_submitted_timestamp DESC NULLS LAST, approved_timestamp DESC NULLS LAST, service_date_to DESC NULLS LAST, total_amount DESC NULLS LAST, submission_source DESC NULLS LAST) = 1
), r AS (
    SELECT buyer_duns,
           CASE WHEN submission_source IN ('EMI', 'API') THEN 'EMI' ELSE 'Direct Entry' END
               AS submission_source_group,
           CAST(date_trunc('month', submitted_timestamp AT TIME ZONE 'UTC') AS DATE) AS activity_month,
           total_amount,
           date_sub('day', last_submitted_timestamp AT TIME ZONE 'UTC', approved_timestamp AT TIME ZONE 'UTC') AS approval,
           date_sub('day', service_date_to AT TIME ZONE 'UTC', submitted_timestamp AT TIME ZONE 'UTC') AS lag
    FROM latest
)
SELECT buyer_duns, submission_source_group, activity_month,
       CAST(count(*) AS BIGINT) AS ticket_count,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_amount,
       avg(approval) AS avg_approval_days,
       avg(lag) AS avg_submission_lag_days
FROM r
GROUP BY buyer_duns, submission_source_group, activity_month
