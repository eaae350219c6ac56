-- Logged invoice rows neither cancelled nor disputed.
SELECT * FROM invoice_log WHERE status IS NULL OR status NOT IN ('Cancelled', 'Disputed')
