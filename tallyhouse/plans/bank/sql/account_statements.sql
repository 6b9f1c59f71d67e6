WITH lines AS (
    SELECT from_account_id AS account_id, transaction_id, created_at, 'debit' AS side,
           -coalesce(amount_kzt, 0) AS signed_kzt
    FROM bank_transactions WHERE status = 'completed' AND from_account_id IS NOT NULL
    UNION ALL
    SELECT to_account_id, transaction_id, created_at, 'credit', coalesce(amount_kzt, 0)
    FROM bank_transactions WHERE status = 'completed' AND to_account_id IS NOT NULL
)
SELECT account_id, row_number() OVER so_far AS line_no, transaction_id, side, signed_kzt,
       sum(signed_kzt) OVER so_far AS running_kzt
FROM lines
WINDOW so_far AS (
    PARTITION BY account_id ORDER BY created_at NULLS LAST, transaction_id, side DESC)
