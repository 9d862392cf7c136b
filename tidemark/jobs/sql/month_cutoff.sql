-- Month cutoffs (6 months, Asia/Yangon = UTC+06:30, no daylight saving) per invocation.
WITH d AS (
  SELECT DISTINCT invocation_id, invoked_at,
         make_timestamp(epoch_us(invoked_at)) AS utc_wall
  FROM run_results
), l AS (
  SELECT *, date_trunc('month', utc_wall + INTERVAL 390 MINUTE) - INTERVAL 6 MONTH AS month_start
  FROM d
)
SELECT invocation_id, invoked_at AS as_of,
       month_start + INTERVAL 1 DAY - INTERVAL 390 MINUTE AS cutoff_as_coded,
       month_start - INTERVAL 390 MINUTE AS cutoff_calendar
FROM l
