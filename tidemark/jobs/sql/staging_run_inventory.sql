-- Per staging table and run: rows, keys, repeats, key range, staging times, keys in source, logged ok.
WITH s AS (
  SELECT 'txn_staging' AS staging_table, run_id, staged_at,
         CAST(json_extract_string(payload, '$.id') AS BIGINT) AS row_key FROM txn_staging
  UNION ALL
  SELECT 'charge_staging', run_id, staged_at, CAST(json_extract_string(payload, '$.id') AS BIGINT) FROM charge_staging
), ok AS (
  SELECT DISTINCT u.r.run_id AS run_id FROM run_results, unnest(results) AS u(r)
  WHERE u.r.ok AND u.r.run_id IS NOT NULL
)
SELECT staging_table, run_id, count(*) AS rows, count(DISTINCT row_key) AS keys,
       count(*) - count(DISTINCT row_key) AS repeats, min(row_key) AS min_key, max(row_key) AS max_key,
       min(staged_at) AS first_staged, max(staged_at) AS last_staged,
       count(DISTINCT row_key) FILTER (WHERE (staging_table = 'txn_staging' AND row_key IN (SELECT id FROM payment_txns))
                                          OR (staging_table = 'charge_staging' AND row_key IN (SELECT id FROM charge_requests))) AS in_source,
       run_id IN (SELECT run_id FROM ok) AS logged_ok
FROM s GROUP BY staging_table, run_id
