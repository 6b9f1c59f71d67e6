WITH lists AS (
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
), totals AS (
    SELECT batch_id, count(position) AS payment_count,
           coalesce(sum(TRY_CAST(element ->> 'amount' AS DECIMAL(38, 2))), 0) AS required
    FROM readable LEFT JOIN elements USING (batch_id) GROUP BY batch_id
)
SELECT batch_id,
       CASE WHEN account_id IS NULL THEN 'COMPANY_ACCOUNT_NOT_FOUND'
            WHEN NOT is_active THEN 'COMPANY_ACCOUNT_INACTIVE'
            WHEN required IS NULL THEN 'BAD_PAYMENTS'
            WHEN balance < required THEN 'INSUFFICIENT_COMPANY_FUNDS'
            ELSE 'OK' END AS code,
       payment_count, required, balance AS available,
       least(bits, (1::HUGEINT << 64) - bits)::BIGINT AS company_key
FROM (SELECT *, ('0x' || md5(company_account_number)[:16])::UBIGINT::HUGEINT AS bits FROM lists)
LEFT JOIN totals USING (batch_id)
LEFT JOIN bank_accounts ON account_number = company_account_number
