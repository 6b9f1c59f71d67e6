SELECT from_account_id,
       row_number() OVER (
           PARTITION BY from_account_id ORDER BY created_at DESC NULLS FIRST, transaction_id
       )::INT AS recency,
       transaction_id, created_at, amount_kzt, status
FROM bank_transactions
WHERE from_account_id IS NOT NULL
QUALIFY recency <= 5
