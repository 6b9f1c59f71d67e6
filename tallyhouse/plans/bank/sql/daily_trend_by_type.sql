WITH dated AS (
    SELECT timezone('UTC', created_at)::DATE AS tx_date, type, transaction_id, amount_kzt
    FROM bank_transactions WHERE status = 'completed' AND created_at IS NOT NULL
), calendar AS (
    SELECT day::DATE AS tx_date, unnest(['transfer', 'deposit', 'withdrawal', 'salary']) AS type
    FROM (SELECT unnest(generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY)) AS day
          FROM dated)
), days AS (
    SELECT tx_date, type, count(transaction_id) AS tx_count,
           coalesce(sum(amount_kzt), 0) AS total_kzt
    FROM calendar LEFT JOIN dated USING (tx_date, type) GROUP BY ALL
)
SELECT *, sum(total_kzt) OVER so_far AS running_total_kzt,
       (total_kzt - lag(total_kzt) OVER so_far)::DOUBLE * 100
           / nullif(lag(total_kzt) OVER so_far, 0)::DOUBLE AS day_over_day_pct
FROM days
WINDOW so_far AS (PARTITION BY type ORDER BY tx_date)
