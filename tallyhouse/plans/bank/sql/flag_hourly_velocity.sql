SELECT from_account_id, time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start,
       count(*) AS tx_count
FROM bank_transactions
GROUP BY ALL
HAVING tx_count > 10
