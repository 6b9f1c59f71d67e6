WITH current_rates AS (
    SELECT from_currency, to_currency, rate
    FROM exchange_rates
    WHERE valid_to IS NULL
       OR TIMESTAMPTZ '2024-06-30 23:59:59+00' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY from_currency, to_currency ORDER BY valid_from DESC, rate_id) = 1
), lists AS (
    SELECT DISTINCT batch_id, company_account_number,
        CASE WHEN json_type(TRY_CAST(payments AS JSON)) = 'ARRAY' THEN payments END AS doc
    FROM payroll_batches
), elements AS (
    SELECT batch_id, unnest(doc -> '$[*]') AS element,
           generate_subscripts(doc -> '$[*]', 1) - 1 AS position
    FROM lists
), readable AS (
    SELECT * FROM lists
    WHERE doc IS NOT NULL AND batch_id NOT IN (
        SELECT batch_id FROM elements
        WHERE json_type(element) <> 'OBJECT'
           OR json_type(element, '$.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
), payments AS (
    SELECT batch_id, position, currency, element ->> 'iin' AS iin,
           TRY_CAST(element ->> 'amount' AS DECIMAL(18, 2)) AS amount
    FROM readable
    JOIN bank_accounts ON account_number = company_account_number AND is_active
    JOIN elements USING (batch_id)
), routed AS (
    SELECT p.*, a.account_number,
           CASE WHEN a.currency = p.currency THEN 1 ELSE r.rate END AS dealt_rate,
           CASE WHEN c.customer_id IS NULL THEN 'customer_not_found'
                WHEN a.account_id IS NULL THEN 'no_active_account'
                WHEN dealt_rate IS NULL THEN 'no_rate'
                ELSE 'routed' END AS outcome
    FROM payments p
    LEFT JOIN bank_customers c ON c.iin = p.iin
    LEFT JOIN bank_accounts a ON a.customer_id = c.customer_id AND a.is_active
    LEFT JOIN current_rates r ON r.from_currency = p.currency AND r.to_currency = a.currency
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, position ORDER BY a.currency <> p.currency, a.account_number) = 1
)
SELECT batch_id,
       count(*) FILTER (outcome = 'routed') AS successful_count,
       count(*) FILTER (outcome <> 'routed') AS failed_count,
       coalesce(list({iin: iin, reason: outcome} ORDER BY position)
                FILTER (outcome <> 'routed'), []) AS failed_details,
       coalesce(list({iin: iin, account: routed.account_number, amount: amount} ORDER BY position)
                FILTER (outcome = 'routed'), []) AS updates
FROM readable
JOIN bank_accounts company ON company.account_number = company_account_number AND is_active
LEFT JOIN routed USING (batch_id)
GROUP BY batch_id
