-- Staged rows, distinct staged keys and keys still in payment_txns per run.
WITH s AS (
  SELECT run_id, CAST(json_extract_string(payload, '$.id') AS BIGINT) AS row_key FROM txn_staging
)
SELECT 'payment_txns' AS table_name, run_id, count(*) AS staged, count(DISTINCT row_key) AS staged_keys,
       count(DISTINCT row_key) FILTER (WHERE row_key IN (SELECT id FROM payment_txns)) AS moved,
       count(*) = 0 AS skipped
FROM s GROUP BY run_id
