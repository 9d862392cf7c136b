-- payment_txns as stored.
SELECT * FROM payment_txns
