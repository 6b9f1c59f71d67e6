SELECT timezone('UTC', created_at)::DATE AS tx_date, count(*) AS row_count,
       coalesce(sum(amount_kzt), 0) AS total_kzt,
       count(*) FILTER (amount_kzt > 5000000) AS alert_count
FROM bank_transactions
GROUP BY ALL
