WITH ledger AS (
    SELECT transaction_id, from_account_id, to_account_id, amount, currency, amount_kzt, created_at
    FROM bank_transactions
)
SELECT 'big_amount' AS reason, * FROM ledger WHERE amount_kzt > 5000000
UNION ALL BY NAME
SELECT 'many_in_hour' AS reason, from_account_id,
       time_bucket(INTERVAL 1 HOUR, created_at) AS created_at
FROM ledger GROUP BY ALL HAVING count(*) > 10
UNION ALL BY NAME
SELECT 'rapid_seq' AS reason, later.*
FROM ledger later JOIN ledger earlier USING (from_account_id)
WHERE epoch_us(later.created_at) - epoch_us(earlier.created_at) BETWEEN 1 AND 59999999
