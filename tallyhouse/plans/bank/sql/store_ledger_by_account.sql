SELECT from_account_id, count(*) AS tx_count, min(created_at) AS first_at,
       max(created_at) AS last_at,
       count(*) FILTER (strftime(timezone('UTC', created_at), '%Y-%m') = '2024-06') AS june_count
FROM bank_transactions
GROUP BY ALL
