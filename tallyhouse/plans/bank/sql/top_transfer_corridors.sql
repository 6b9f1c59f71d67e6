WITH owners AS (SELECT account_id, customer_id, full_name FROM bank_accounts NATURAL JOIN bank_customers),
corridors AS (
    SELECT payer.customer_id AS from_customer_id, payer.full_name AS from_name,
           payee.customer_id AS to_customer_id, payee.full_name AS to_name,
           count(*) AS tx_count, coalesce(sum(amount_kzt), 0) AS total_kzt
    FROM bank_transactions
    JOIN owners payer ON payer.account_id = from_account_id
    JOIN owners payee ON payee.account_id = to_account_id
    WHERE type = 'transfer' AND status = 'completed' AND payer.customer_id <> payee.customer_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_kzt DESC, from_customer_id, to_customer_id) AS position, *
FROM corridors
ORDER BY position
LIMIT 20
