-- Periods archived two or more times for one deployment and table.
WITH d AS (SELECT DISTINCT ON (invocation_id) * FROM run_results),
e AS (SELECT d.deployment, d.cutoff AS doc_cutoff, u.r FROM d, unnest(d.results) AS u(r)),
f AS (
  SELECT deployment, r."table" AS table_name, CAST(coalesce(r.cutoff, doc_cutoff) AS TIMESTAMPTZ) AS cutoff,
         r.file_url AS archive_path, r.moved
  FROM e WHERE coalesce(r.ok, false) AND NOT coalesce(r.skipped, false) AND r.file_url IS NOT NULL
)
SELECT deployment, table_name, cutoff, count(*) AS archives, list_sort(list_distinct(list(archive_path))) AS paths,
       CAST(coalesce(sum(coalesce(moved, 0)), 0) AS BIGINT) AS moved
FROM f WHERE cutoff IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
