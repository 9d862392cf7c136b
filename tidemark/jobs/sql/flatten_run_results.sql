-- One run-log row per table result of each distinct invocation.
WITH d AS (SELECT DISTINCT ON (invocation_id) * FROM run_results),
e AS (
  SELECT d.*, u.r, u.i - 1 AS position
  FROM d, unnest(d.results) WITH ORDINALITY AS u(r, i)
)
SELECT invocation_id, CAST(position AS INTEGER) AS position, invoked_at,
       r."table" AS table_name, r.run_id, r.ok, r.staged, r.moved, r.skipped,
       CAST(coalesce(r.cutoff, cutoff) AS TIMESTAMPTZ) AS cutoff,
       cutoff_months, cutoff_days, forced_run, r.file_url AS archive_path, r."error" AS error
FROM e
