WITH current_rates AS (
    SELECT from_currency, to_currency, rate
    FROM exchange_rates
    WHERE valid_to IS NULL
       OR TIMESTAMPTZ '2024-06-30 23:59:59+00' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id) = 1
)
SELECT customer_id, a.account_id AS from_account_id, b.account_id AS to_account_id,
       CASE WHEN a.currency = b.currency THEN 1 ELSE rate END AS rate
FROM bank_accounts a
JOIN bank_accounts b USING (customer_id)
LEFT JOIN current_rates ON from_currency = a.currency AND to_currency = b.currency
WHERE a.is_active AND b.is_active AND a.account_id <> b.account_id
