-- txn_staging without the run that has the most staging rows.
SELECT stage_id, run_id, payload, staged_at FROM txn_staging
WHERE run_id <> (SELECT run_id FROM txn_staging GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
