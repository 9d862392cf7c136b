-- Source key of every staged payload.
SELECT stage_id, run_id, CAST(json_extract_string(payload, '$.id') AS BIGINT) AS row_key
FROM txn_staging
