-- Null-key group and keys held by differing rows, per source table.
WITH r AS (
  SELECT 'payment_txns' AS table_name, id, to_json(p) AS v FROM payment_txns p
  UNION ALL
  SELECT 'charge_requests', id, to_json(c) FROM charge_requests c
), g AS (
  SELECT table_name, id AS row_key, count(*) AS rows, count(DISTINCT v) AS versions
  FROM r GROUP BY table_name, id
)
SELECT table_name, row_key, CASE WHEN row_key IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason,
       rows, versions
FROM g WHERE row_key IS NULL OR versions >= 2
