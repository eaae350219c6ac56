-- Historical fetch plan from 2024-01-15 to 2025-06-10: one window per supplier and month.
SELECT duns,
       greatest(CAST(m AS DATE), DATE '2024-01-15') AS start_date,
       least(CAST(last_day(m) AS DATE), DATE '2025-06-10') AS end_date
FROM party_registry,
     unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS g(m)
WHERE party_type = 'supplier'
