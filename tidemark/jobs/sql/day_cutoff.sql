-- Day cutoffs (3 days, Asia/Yangon = UTC+06:30) per invocation.
WITH d AS (
  SELECT DISTINCT invocation_id, invoked_at,
         date_trunc('day', make_timestamp(epoch_us(invoked_at)) + INTERVAL 390 MINUTE) AS local_day
  FROM run_results
)
SELECT invocation_id, invoked_at AS as_of,
       local_day - INTERVAL 2 DAY - INTERVAL 390 MINUTE AS cutoff_as_coded,
       local_day - INTERVAL 3 DAY - INTERVAL 390 MINUTE AS cutoff_calendar
FROM d
