SELECT account_id, account_number, a.currency, count(*) AS sent_count,
       coalesce(sum(amount_kzt), 0) AS sent_kzt
FROM bank_accounts a JOIN bank_transactions ON from_account_id = account_id
WHERE status = 'completed'
GROUP BY ALL
