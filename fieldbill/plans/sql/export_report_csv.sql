-- The monthly ticket report, as read back from its CSV export.
WITH t AS (
    SELECT supplier,
           CAST(date_trunc('month', ticket_created_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
           submission_source, total_amount, ticket_status, last_disputed_timestamp,
           CASE WHEN ticket_created_timestamp > service_date_to
                THEN date_sub('day', service_date_to AT TIME ZONE 'UTC',
                              ticket_created_timestamp AT TIME ZONE 'UTC') END AS sub_lag,
           CASE WHEN approved_timestamp > service_date_to
                THEN date_sub('day', service_date_to AT TIME ZONE 'UTC',
                              approved_timestamp AT TIME ZONE 'UTC') END AS appr_lag
    FROM ticket_store
), g AS (
    SELECT supplier, month, submission_source,
           count(*) AS n,
           sum(total_amount) AS amount,
           sum(sub_lag) AS sub_sum, count(sub_lag) AS sub_n,
           sum(appr_lag) AS appr_sum, count(appr_lag) AS appr_n,
           sum(CAST(ticket_status = 'CANCELLED' AS INTEGER)) AS canceled,
           sum(CAST(last_disputed_timestamp IS NOT NULL AS INTEGER)) AS disputed,
           sum(CAST(ticket_status = 'APPROVED' AND last_disputed_timestamp IS NULL AS INTEGER))
               AS clean
    FROM t
    GROUP BY supplier, month, submission_source
)
SELECT supplier, month, submission_source,
       CAST(n AS BIGINT) AS ticket_count,
       CAST(amount AS DECIMAL(22, 2)) AS ticket_amount,
       CASE WHEN sub_n > 0 THEN ((20 * sub_sum + sub_n) // (2 * sub_n)) / 10.0 END
           AS avg_submission_lag_days,
       CASE WHEN appr_n > 0 THEN ((20 * appr_sum + appr_n) // (2 * appr_n)) / 10.0 END
           AS avg_approved_days,
       CAST(canceled AS BIGINT) AS canceled,
       ((2000 * canceled + n) // (2 * n)) / 10.0 AS canceled_pct,
       CAST(disputed AS BIGINT) AS disputed,
       ((2000 * disputed + n) // (2 * n)) / 10.0 AS disputed_pct,
       CAST(clean AS BIGINT) AS approved_without_dispute,
       ((2000 * clean + n) // (2 * n)) / 10.0 AS approved_without_dispute_pct
FROM g
