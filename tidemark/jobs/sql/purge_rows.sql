-- payment_txns without the staged keys of the largest run; null ids kept.
WITH run AS (SELECT run_id FROM txn_staging GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
k AS (
  SELECT DISTINCT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS row_key
  FROM txn_staging WHERE run_id = (SELECT run_id FROM run)
)
SELECT * FROM payment_txns p
WHERE p.id IS NULL OR p.id NOT IN (SELECT row_key FROM k WHERE row_key IS NOT NULL)
