SELECT later.transaction_id, from_account_id, later.created_at, count(*) AS earlier_count
FROM bank_transactions later JOIN bank_transactions earlier USING (from_account_id)
WHERE epoch_us(later.created_at) - epoch_us(earlier.created_at) BETWEEN 1 AND 59999999
GROUP BY ALL
