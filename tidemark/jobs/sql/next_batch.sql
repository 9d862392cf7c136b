-- The 10,000 smallest valid expired keys (valid: not null, all rows equal and expired).
WITH k AS (
  SELECT id, count(*) AS n, count(DISTINCT t) AS versions,
         count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2025-01-01 17:30:00+00') AS e
  FROM (SELECT id, created_at, to_json(p) AS t FROM payment_txns p) s
  WHERE id IS NOT NULL GROUP BY id
)
SELECT id AS row_key FROM k WHERE versions = 1 AND e = n ORDER BY id LIMIT 10000
