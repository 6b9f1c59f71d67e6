SELECT transaction_id, from_account_id, to_account_id, amount, currency, amount_kzt, created_at,
       type, status
FROM bank_transactions
WHERE amount_kzt > 5000000
