WITH marked AS (
    SELECT from_account_id, amount_kzt,
           count(*) OVER hour > 10 AND row_number() OVER hour = 1
               AND created_at IS NOT NULL AS opens_busy_hour,
           created_at IS NOT NULL AND count(*) OVER (
               PARTITION BY from_account_id ORDER BY epoch_us(created_at)
               RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING) > 0 AS is_rapid
    FROM bank_transactions
    WINDOW hour AS (PARTITION BY from_account_id, time_bucket(INTERVAL 1 HOUR, created_at))
)
SELECT customer_id, status, count(*) AS tx_count,
       count(*) FILTER (amount_kzt > 5000000) AS big_count,
       count(*) FILTER (opens_busy_hour) AS busy_hours,
       count(*) FILTER (is_rapid) AS rapid_count
FROM marked
JOIN bank_accounts ON account_id = from_account_id
JOIN bank_customers USING (customer_id)
GROUP BY customer_id, status
HAVING big_count + busy_hours + rapid_count > 0
