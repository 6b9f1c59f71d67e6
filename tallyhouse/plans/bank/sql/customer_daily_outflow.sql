SELECT customer_id, timezone('UTC', t.created_at)::DATE AS tx_date, count(*) AS tx_count,
       coalesce(sum(amount_kzt), 0) AS outflow_kzt,
       coalesce(outflow_kzt > daily_limit_kzt, false) AS over_limit
FROM bank_transactions t
JOIN bank_accounts ON account_id = from_account_id
JOIN bank_customers USING (customer_id)
WHERE t.status = 'completed' AND t.created_at IS NOT NULL
GROUP BY customer_id, tx_date, daily_limit_kzt
