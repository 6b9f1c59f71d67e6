WITH asked AS (
    SELECT DISTINCT record_id AS customer_id FROM row_changes
    WHERE table_name = 'bank_customers' AND action = 'DELETE' AND record_id IS NOT NULL
), involvement AS (
    SELECT transaction_id, unnest([from_account_id, to_account_id]) AS account_id
    FROM bank_transactions
)
SELECT customer_id,
       CASE WHEN count(iin) = 0 THEN 'not_found'
            WHEN count(transaction_id) > 0 THEN 'blocked'
            ELSE 'deleted' END AS outcome,
       count(DISTINCT account_id) AS account_count,
       count(DISTINCT transaction_id) AS blocking_rows
FROM asked
LEFT JOIN bank_customers USING (customer_id)
LEFT JOIN bank_accounts USING (customer_id)
LEFT JOIN involvement USING (account_id)
GROUP BY customer_id
