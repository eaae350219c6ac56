-- Legacy invoice turnaround per supplier name, channel and month of status date.
WITH latest AS (
SELECT invoice_number, supplier, invoice_date, status, status_date, amount, submission_type, ingested_at
FROM invoice_log
QUALIFY row_number() OVER (PARTITION BY invoice_number, status
                           ORDER BY ingested_at DESC, supplier DESC NULLS LAST, invoice_date DESC NULLS LAST, status_date DESC NULLS LAST, amount DESC NULLS LAST, submission_type DESC NULLS LAST) = 1
), r AS (
    SELECT supplier,
           CASE WHEN submission_type IN ('B2B', 'EMI', 'API') THEN 'EMI' ELSE 'Direct Entry' END
               AS submission_source_group,
           CAST(date_trunc('month', status_date AT TIME ZONE 'UTC') AS DATE) AS invoice_month,
           amount,
           CASE WHEN status IS NULL OR status = 'Approved'
                THEN date_sub('day', invoice_date AT TIME ZONE 'UTC', status_date AT TIME ZONE 'UTC') END AS approval,
           CASE WHEN status IS NULL OR status IN ('Submitted', 'Saved', 'Re-Submitted')
                THEN date_sub('day', invoice_date AT TIME ZONE 'UTC', status_date AT TIME ZONE 'UTC') END AS lag
    FROM latest
    WHERE status IS NULL OR status NOT IN ('Cancelled', 'Disputed')
), rep AS (
SELECT supplier, submission_source_group, invoice_month,
       CAST(count(*) AS BIGINT) AS invoice_count,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       avg(approval) AS avg_approval_days,
       avg(lag) AS avg_submission_lag_days
FROM r
GROUP BY supplier, submission_source_group, invoice_month
)
SELECT * FROM rep
