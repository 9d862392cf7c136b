-- Per deployment and table: attempts, outcomes, rows moved, last good cutoff.
WITH d AS (SELECT DISTINCT ON (invocation_id) * FROM run_results),
e AS (
  SELECT d.deployment, d.invoked_at, d.cutoff AS doc_cutoff, u.r
  FROM d, unnest(d.results) AS u(r)
)
SELECT deployment, r."table" AS table_name, count(*) AS attempts,
       count(*) FILTER (WHERE coalesce(r.ok, false)) AS ok_runs,
       count(*) FILTER (WHERE NOT coalesce(r.ok, false)) AS failed_runs,
       count(*) FILTER (WHERE coalesce(r.ok, false) AND coalesce(r.skipped, false)) AS skipped_runs,
       CAST(coalesce(sum(coalesce(r.moved, 0)) FILTER (WHERE coalesce(r.ok, false)), 0) AS BIGINT) AS moved,
       max(CAST(coalesce(r.cutoff, doc_cutoff) AS TIMESTAMPTZ)) FILTER (WHERE coalesce(r.ok, false)) AS last_ok_cutoff,
       max(invoked_at) FILTER (WHERE NOT coalesce(r.ok, false)) AS last_failure_at
FROM e GROUP BY ALL
