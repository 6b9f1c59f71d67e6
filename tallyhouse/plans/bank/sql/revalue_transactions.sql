WITH rated AS (
    SELECT t.*, CASE WHEN currency = 'KZT' THEN 1 ELSE rate END AS rate
    FROM bank_transactions t
    LEFT JOIN (FROM exchange_rates WHERE to_currency = 'KZT') ON from_currency = currency
        AND created_at >= valid_from AND created_at <= coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from DESC, rate_id) = 1
)
SELECT transaction_id, rate, round(amount::DECIMAL(38, 2) * rate, 2) AS revalued_kzt,
       revalued_kzt - amount_kzt AS difference_kzt
FROM rated
