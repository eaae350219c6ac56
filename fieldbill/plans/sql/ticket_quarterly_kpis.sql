-- Quarterly roll-up of the monthly ticket KPIs, lags weighted by ticket count.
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
), m AS (
    SELECT supplier, month, submission_source,
           count(*) AS n,
           sum(total_amount) AS amount,
           CASE WHEN count(sub_lag) > 0
                THEN (20 * sum(sub_lag) + count(sub_lag)) // (2 * count(sub_lag)) END AS sub10,
           CASE WHEN count(appr_lag) > 0
                THEN (20 * sum(appr_lag) + count(appr_lag)) // (2 * count(appr_lag)) END AS appr10,
           sum(CAST(ticket_status = 'CANCELLED' AS INTEGER)) AS canceled,
           sum(CAST(last_disputed_timestamp IS NOT NULL AS INTEGER)) AS disputed,
           sum(CAST(ticket_status = 'APPROVED' AND last_disputed_timestamp IS NULL AS INTEGER))
               AS clean
    FROM t
    GROUP BY supplier, month, submission_source
), q AS (
    SELECT supplier, CAST(date_trunc('quarter', month) AS DATE) AS quarter, submission_source,
           sum(n) AS n, sum(amount) AS amount,
           sum(sub10 * n) AS sub_w, sum(appr10 * n) AS appr_w,
           sum(canceled) AS canceled, sum(disputed) AS disputed, sum(clean) AS clean
    FROM m
    GROUP BY 1, 2, 3
)
SELECT supplier, quarter, submission_source,
       CAST(n AS BIGINT) AS ticket_count,
       CAST(amount AS DECIMAL(22, 2)) AS ticket_amount,
       CASE WHEN sub_w IS NOT NULL THEN ((2 * sub_w + n) // (2 * n)) / 10.0 END
           AS avg_submission_lag_days,
       CASE WHEN appr_w IS NOT NULL THEN ((2 * appr_w + n) // (2 * n)) / 10.0 END
           AS avg_approved_days,
       CAST(canceled AS BIGINT) AS canceled,
       ((2000 * canceled + n) // (2 * n)) / 10.0 AS canceled_pct,
       CAST(disputed AS BIGINT) AS disputed,
       ((2000 * disputed + n) // (2 * n)) / 10.0 AS disputed_pct,
       CAST(clean AS BIGINT) AS approved_without_dispute,
       ((2000 * clean + n) // (2 * n)) / 10.0 AS approved_without_dispute_pct
FROM q
