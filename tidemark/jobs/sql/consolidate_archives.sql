-- One archive for each staging table and month, holding the record of each id that was staged last.
WITH staged AS (
  SELECT 'txn_staging' AS staging_table, *, payload->>'$.created_at' AS made FROM txn_staging
  UNION ALL
  SELECT 'charge_staging', *, payload->>'$.requested_at' FROM charge_staging
), names AS (
  SELECT DISTINCT staging_table, run_id, unnest(json_keys(payload)) AS name FROM staged
), ranked AS (
  SELECT *, CAST(payload->>'$.id' AS BIGINT) AS id, strftime(CAST(made AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m') AS month,
         coalesce(payload->>'$.id', 'stage ' || stage_id) AS record
  FROM staged
), kept AS (
  SELECT staging_table, record, count(*) - 1 AS copies, arg_max(run_id, stage_id) AS run_id,
         arg_max(struct_pack(month := month), stage_id).month AS month
  FROM ranked GROUP BY staging_table, record
), headers AS (
  SELECT staging_table, month, list_sort(list(DISTINCT name)) AS header
  FROM (SELECT DISTINCT staging_table, month, run_id FROM kept) JOIN names USING (staging_table, run_id)
  GROUP BY staging_table, month
), sizes AS (
  SELECT staging_table, month, count(*) AS records, sum(copies)::BIGINT AS copies, count(DISTINCT run_id) AS runs
  FROM kept GROUP BY staging_table, month
)
SELECT s.*, h.header FROM sizes s JOIN headers h ON s.staging_table = h.staging_table AND s.month IS NOT DISTINCT FROM h.month
