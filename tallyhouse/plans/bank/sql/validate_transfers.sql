WITH current_rates AS (
    SELECT from_currency, to_currency, rate
    FROM exchange_rates
    WHERE valid_to IS NULL
       OR TIMESTAMPTZ '2024-06-30 23:59:59+00' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id) = 1
), spent AS (
    SELECT customer_id, sum(amount_kzt) AS spent_kzt
    FROM bank_transactions JOIN bank_accounts ON account_id = from_account_id
    WHERE status = 'completed' AND timezone('UTC', created_at)::DATE = DATE '2024-06-30'
    GROUP BY customer_id
), judged AS (
    SELECT request_id, amount::DECIMAL(38, 2) AS wide,
           CASE WHEN q.currency = a.currency THEN 1 ELSE ra.rate END AS from_rate,
           CASE WHEN q.currency = b.currency THEN 1 ELSE rb.rate END AS to_rate,
           CASE WHEN q.currency = 'KZT' THEN 1 ELSE rk.rate END AS home_rate,
           round(wide * home_rate, 2) AS kzt,
           CASE WHEN a.account_id = b.account_id THEN round(a.balance - wide * from_rate, 2)
                ELSE b.balance END AS before_credit,
           CASE WHEN amount <= 0 THEN 'INVALID_AMOUNT'
                WHEN a.account_id IS NULL THEN 'FROM_ACCOUNT_NOT_FOUND'
                WHEN b.account_id IS NULL THEN 'TO_ACCOUNT_NOT_FOUND'
                WHEN NOT a.is_active THEN 'FROM_ACCOUNT_INACTIVE'
                WHEN NOT b.is_active THEN 'TO_ACCOUNT_INACTIVE'
                WHEN c.status <> 'active' THEN 'CUSTOMER_NOT_ACTIVE'
                WHEN from_rate IS NULL OR home_rate IS NULL THEN 'NO_RATE'
                WHEN coalesce(spent_kzt, 0) + kzt > daily_limit_kzt THEN 'DAILY_LIMIT_EXCEEDED'
                WHEN a.balance < wide * from_rate THEN 'INSUFFICIENT_FUNDS'
                WHEN kzt < 10000000000000000
                 AND round(before_credit + wide * to_rate, 2) < 10000000000000000 THEN 'OK'
                ELSE 'TRANSFER_FAILED' END AS code
    FROM (SELECT DISTINCT * FROM transfer_requests) q
    LEFT JOIN bank_accounts a ON a.account_number = from_account_number
    LEFT JOIN bank_accounts b ON b.account_number = to_account_number
    LEFT JOIN bank_customers c ON c.customer_id = a.customer_id
    LEFT JOIN spent s ON s.customer_id = a.customer_id
    LEFT JOIN current_rates ra ON ra.from_currency = q.currency AND ra.to_currency = a.currency
    LEFT JOIN current_rates rb ON rb.from_currency = q.currency AND rb.to_currency = b.currency
    LEFT JOIN current_rates rk ON rk.from_currency = q.currency AND rk.to_currency = 'KZT'
)
SELECT request_id, code, (CASE WHEN code = 'OK' THEN kzt END)::DECIMAL(18, 2) AS amount_kzt,
       CASE WHEN code LIKE '%ACCOUNT_INACTIVE' THEN 'accounts'
            WHEN code = 'CUSTOMER_NOT_ACTIVE' THEN 'customers'
            ELSE 'transactions' END AS audit_table
FROM judged
