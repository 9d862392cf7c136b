-- Per known-source policy: cutoff (months from the policy, default 6) and counts at 30 June 2025 17:35 UTC.
WITH p AS (
  SELECT policy_name, source_table,
         CASE WHEN TRY_CAST(trim(months_setting) AS DOUBLE) >= 1
                   AND isfinite(TRY_CAST(trim(months_setting) AS DOUBLE))
              THEN CAST(floor(TRY_CAST(trim(months_setting) AS DOUBLE)) AS INTEGER) ELSE 6 END AS months
  FROM retention_policies WHERE source_table IN ('payment_txns', 'charge_requests')
), c AS (
  SELECT *, TIMESTAMP '2025-07-01 00:00:00' - to_months(months) + INTERVAL 1 DAY - INTERVAL 390 MINUTE AS cutoff
  FROM p
), src AS (
  SELECT 'payment_txns' AS source_table, id, make_timestamp(epoch_us(created_at)) AS t, to_json(x) AS v FROM payment_txns x
  UNION ALL
  SELECT 'charge_requests', id, make_timestamp(epoch_us(requested_at)), to_json(y) FROM charge_requests y
), k AS (
  SELECT source_table, id, count(*) AS n, count(DISTINCT v) AS versions FROM src GROUP BY ALL
)
SELECT c.policy_name, c.cutoff,
       (SELECT count(*) FROM src s WHERE s.source_table = c.source_table) AS rows,
       (SELECT count(*) FROM src s WHERE s.source_table = c.source_table AND s.t < c.cutoff) AS expired,
       (SELECT count(*) FROM src s WHERE s.source_table = c.source_table AND NOT coalesce(s.t < c.cutoff, false)) AS retained,
       (SELECT count(*) FROM src s WHERE s.source_table = c.source_table AND s.t IS NULL) AS null_time,
       (SELECT coalesce(sum(n), 0) FROM k WHERE k.source_table = c.source_table AND (k.id IS NULL OR k.versions >= 2)) AS invalid_rows,
       (SELECT count(*) FROM k WHERE k.source_table = c.source_table AND k.id IS NOT NULL AND k.versions = 1
          AND NOT EXISTS (SELECT 1 FROM src s WHERE s.source_table = k.source_table AND s.id = k.id
                          AND NOT coalesce(s.t < c.cutoff, false))) AS archivable_keys
FROM c
