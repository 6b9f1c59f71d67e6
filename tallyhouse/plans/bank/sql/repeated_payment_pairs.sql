SELECT earlier.transaction_id AS earlier_id, later.transaction_id AS later_id, from_account_id,
       amount, epoch_us(later.created_at) - epoch_us(earlier.created_at) AS gap_micros
FROM bank_transactions earlier
JOIN bank_transactions later USING (from_account_id, amount, currency)
WHERE earlier.to_account_id IS NOT DISTINCT FROM later.to_account_id
  AND gap_micros BETWEEN 1 AND 59999999
