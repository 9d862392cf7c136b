-- Effective months (finite, >= 1, floored; else 6), batch size and destination checks.
WITH p AS (
  SELECT *, TRY_CAST(trim(months_setting) AS DOUBLE) AS m,
         coalesce(batch_size, 10000) AS b
  FROM retention_policies
)
SELECT policy_name,
       CASE WHEN months_setting IS NOT NULL AND trim(months_setting) <> ''
                 AND m IS NOT NULL AND isfinite(m) AND m >= 1
            THEN CAST(floor(m) AS INTEGER) ELSE 6 END AS months,
       CAST(b AS INTEGER) AS batch_size,
       coalesce(destination, '') <> '' AS destination_ok,
       b >= 1 AS batch_ok,
       coalesce(destination, '') <> '' AND b >= 1 AS valid
FROM p
