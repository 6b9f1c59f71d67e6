WITH today AS (
    SELECT * FROM bank_transactions
    WHERE status = 'completed' AND timezone('UTC', created_at)::DATE = DATE '2024-06-30'
), involved AS (
    SELECT transaction_id, from_account_id AS account_id, amount_kzt FROM today
    UNION
    SELECT transaction_id, to_account_id, amount_kzt FROM today
)
SELECT account_id, count(transaction_id) AS tx_count, coalesce(sum(amount_kzt), 0) AS turnover_kzt
FROM bank_accounts LEFT JOIN involved USING (account_id)
GROUP BY account_id
