-- Day 1 of a month on the Yangon clock (UTC+06:30).
SELECT DISTINCT invocation_id,
       day(make_timestamp(epoch_us(invoked_at)) + INTERVAL 390 MINUTE) = 1 AS first_day,
       day(make_timestamp(epoch_us(invoked_at)) + INTERVAL 390 MINUTE) <> 1 AS forced_run
FROM run_results
