-- Expired rows, distinct keys and exact amount per source table and UTC month.
WITH e AS (
  SELECT 'payment_txns' AS table_name, id, created_at AS t, amount FROM payment_txns
  WHERE created_at < TIMESTAMPTZ '2025-01-01 17:30:00+00'
  UNION ALL
  SELECT 'charge_requests', id, requested_at, amount FROM charge_requests
  WHERE requested_at < TIMESTAMPTZ '2025-01-01 17:30:00+00'
)
SELECT table_name, strftime(make_timestamp(epoch_us(t)), '%Y-%m') AS month, count(*) AS rows,
       count(DISTINCT id) AS keys, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM e GROUP BY ALL
