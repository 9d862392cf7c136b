-- Every staged payload of the run with the most staging rows.
SELECT stage_id, payload FROM txn_staging
WHERE run_id = (SELECT run_id FROM txn_staging GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
