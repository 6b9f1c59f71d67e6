SELECT transaction_id, from_account_id, to_account_id, amount, currency, amount_kzt, created_at,
       count(*) OVER (
           PARTITION BY from_account_id ORDER BY epoch_us(created_at)
           RANGE BETWEEN 59999999 PRECEDING AND 1 PRECEDING) AS earlier_count
FROM bank_transactions
WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY earlier_count > 0
