-- Success per invocation: failed when any table result is not ok.
WITH d AS (SELECT DISTINCT ON (invocation_id) * FROM run_results),
f AS (
  SELECT invocation_id, executed,
         coalesce(len(list_filter(results, lambda r: NOT coalesce(r.ok, false))), 0) AS n_failed
  FROM d
)
SELECT invocation_id, executed,
       CASE WHEN executed THEN n_failed = 0 END AS ok,
       CAST(CASE WHEN executed THEN n_failed ELSE 0 END AS INTEGER) AS failed
FROM f
