-- Distinct top-level payload keys per run, ranked (keys here are ASCII, so byte order is UTF-16 order).
WITH k AS (SELECT DISTINCT run_id, unnest(json_keys(payload)) AS key FROM txn_staging)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY key) - 1 AS INTEGER) AS position, key
FROM k
