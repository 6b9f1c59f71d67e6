WITH days AS (
    SELECT timezone('UTC', created_at)::DATE AS tx_date, type, count(*) AS tx_count,
           sum(amount_kzt) AS total_volume_kzt,
           sum(amount_kzt)::DOUBLE / count(amount_kzt) AS avg_amount_kzt
    FROM bank_transactions WHERE status = 'completed' GROUP BY ALL
)
SELECT *, sum(total_volume_kzt) OVER so_far AS running_total_kzt,
       lag(total_volume_kzt) OVER so_far AS prev_day_total_kzt,
       (total_volume_kzt - prev_day_total_kzt)::DOUBLE * 100
           / nullif(prev_day_total_kzt, 0)::DOUBLE AS day_over_day_pct
FROM days
WINDOW so_far AS (ORDER BY tx_date NULLS LAST, type)
