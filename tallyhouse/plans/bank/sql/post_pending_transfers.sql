WITH current_rates AS (
    SELECT from_currency, to_currency, rate
    FROM exchange_rates
    WHERE valid_to IS NULL
       OR TIMESTAMPTZ '2024-06-30 23:59:59+00' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id) = 1
), priced AS (
    SELECT from_account_id, to_account_id, amount::DECIMAL(38, 2) AS wide,
           wide * CASE WHEN t.currency = a.currency THEN 1 ELSE ra.rate END AS debit,
           wide * CASE WHEN t.currency = b.currency THEN 1 ELSE rb.rate END AS credit
    FROM bank_transactions t
    JOIN bank_accounts a ON a.account_id = from_account_id
    JOIN bank_accounts b ON b.account_id = to_account_id
    LEFT JOIN current_rates ra ON ra.from_currency = t.currency AND ra.to_currency = a.currency
    LEFT JOIN current_rates rb ON rb.from_currency = t.currency AND rb.to_currency = b.currency
    WHERE type = 'transfer' AND status = 'pending' AND debit IS NOT NULL AND credit IS NOT NULL
), postings AS (
    SELECT from_account_id AS account_id, -debit AS leg FROM priced
    UNION ALL
    SELECT to_account_id, credit FROM priced
)
SELECT account_id, count(leg) AS legs, balance AS old_balance,
       balance + coalesce(sum(floor(leg * 100 + 0.5)), 0) * 0.01 AS new_balance
FROM bank_accounts LEFT JOIN postings USING (account_id)
GROUP BY account_id, balance
