WITH inserts AS (
    SELECT DISTINCT change_id, record_id AS account_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'bank_accounts' AND action = 'INSERT'
), checked AS (
    SELECT change_id, account_id, doc ->> 'customer_id' AS customer_id,
           doc ->> 'account_number' AS number, doc ->> 'currency' AS currency,
           if(json_exists(doc, '$.balance'), doc ->> 'balance', '0') AS raw,
           TRY_CAST(raw AS DECIMAL(18, 2)) AS balance,
           if(json_exists(doc, '$.is_active'), doc ->> 'is_active', 'true') = 'true' AS is_active,
           CASE WHEN doc IS NULL
                  OR json_type(doc, '$.balance') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                  OR json_type(doc, '$.is_active') NOT IN ('BOOLEAN', 'NULL') THEN '22P02'
                WHEN length(currency) > 3 THEN '22001'
                WHEN raw IS NOT NULL AND balance IS NULL THEN '22003'
                WHEN (account_id || customer_id || number || currency || raw) IS NULL
                  OR is_active IS NULL THEN '23502'
                WHEN currency NOT IN ('KZT', 'USD', 'EUR', 'RUB') THEN '23514'
           END AS failure
    FROM inserts
), judged AS (
    SELECT *,
           CASE WHEN failure IS NOT NULL THEN failure
                WHEN account_id IN (SELECT account_id FROM bank_accounts)
                  OR number IN (SELECT account_number FROM bank_accounts)
                  OR change_id > min(change_id) OVER (PARTITION BY failure, account_id)
                  OR change_id > min(change_id) OVER (PARTITION BY failure, number) THEN '23505'
                WHEN customer_id NOT IN (SELECT customer_id FROM bank_customers) THEN '23503'
           END AS sqlstate
    FROM checked
)
SELECT change_id, sqlstate, if(sqlstate IS NULL, balance, NULL) AS balance,
       if(sqlstate IS NULL, is_active, NULL) AS is_active
FROM judged
