-- payment_txns rows strictly before the cutoff of 30 June 2025 17:35 UTC, 6 months.
SELECT * FROM payment_txns WHERE created_at < TIMESTAMPTZ '2025-01-01 17:30:00+00'
