WITH current_rates AS (
    SELECT from_currency, to_currency, rate
    FROM exchange_rates
    WHERE valid_to IS NULL
       OR TIMESTAMPTZ '2024-06-30 23:59:59+00' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id) = 1
), valued AS (
    SELECT a.*,
           balance::DECIMAL(38, 2) * CASE WHEN currency = 'KZT' THEN 1 ELSE rate END AS exact_kzt,
           sum(exact_kzt) OVER (PARTITION BY customer_id) AS exact_total
    FROM bank_accounts a
    LEFT JOIN current_rates ON from_currency = currency AND to_currency = 'KZT'
    WHERE is_active
), spent AS (
    SELECT customer_id, sum(amount_kzt) AS spent_kzt
    FROM bank_transactions JOIN bank_accounts ON account_id = from_account_id
    WHERE status = 'completed' AND timezone('UTC', created_at)::DATE = DATE '2024-06-30'
    GROUP BY customer_id
), owners AS (
    SELECT *, (coalesce(spent_kzt, 0) * 1000000)::HUGEINT AS dividend,
           nullif((daily_limit_kzt::DECIMAL(38, 2) * 100)::HUGEINT, 0) AS divisor
    FROM bank_customers LEFT JOIN spent USING (customer_id)
)
SELECT customer_id, iin, full_name, email, account_id, account_number, currency, balance,
       round(exact_kzt, 2) AS balance_kzt, round(exact_total, 2) AS total_balance_kzt,
       daily_limit_kzt,
       (sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor)))
       )::DECIMAL(38, 0) * 0.01 AS daily_limit_util_pct,
       rank() OVER (ORDER BY exact_total DESC) AS balance_rank
FROM valued JOIN owners USING (customer_id)
