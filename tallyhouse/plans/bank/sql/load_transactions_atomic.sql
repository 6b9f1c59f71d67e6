WITH inserts AS (
    SELECT DISTINCT change_id, statement_id, record_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'bank_transactions' AND action = 'INSERT'
), given AS (
    SELECT change_id, name, doc ->> name AS text, json_type(doc -> name) AS kind
    FROM (SELECT *, unnest(['amount', 'amount_kzt', 'exchange_rate', 'created_at', 'completed_at'])
              AS name FROM inserts)
    WHERE text IS NOT NULL
), unfit AS (
    SELECT change_id FROM given
    WHERE CASE WHEN name IN ('created_at', 'completed_at')
               THEN NOT regexp_full_match(text, '\d{4}-..-..T([01].|2[0-3]):..:[\d.]+(Z|[+-]..:..)')
                    OR TRY_CAST(text AS TIMESTAMPTZ) IS NULL
               WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN true
               WHEN name = 'exchange_rate' THEN TRY_CAST(text AS DECIMAL(18, 8)) IS NULL
               ELSE TRY_CAST(text AS DECIMAL(18, 2)) IS NULL END
), offered AS (
    SELECT *, TRY_CAST(doc ->> 'amount' AS DECIMAL(18, 2)) AS amount,
           doc ->> 'currency' AS currency, doc ->> 'type' AS type,
           doc ->> 'from_account_id' AS payer, doc ->> 'to_account_id' AS payee,
           if(json_exists(doc, '$.status'), doc ->> 'status', 'pending') AS status
    FROM inserts
), judged AS (
    SELECT change_id, statement_id,
           CASE WHEN doc IS NULL OR change_id IN (FROM unfit) THEN '22P02'
                WHEN length(currency) > 3 OR length(type) > 20 OR length(status) > 20 THEN '22001'
                WHEN amount IS NULL OR (record_id || currency || type || status) IS NULL
                THEN '23502'
                WHEN amount < 0 OR type NOT IN ('transfer', 'deposit', 'withdrawal', 'salary')
                  OR status NOT IN ('pending', 'completed', 'failed', 'reversed') THEN '23514'
                WHEN record_id IN (SELECT transaction_id FROM bank_transactions)
                  OR change_id > min(change_id) OVER (PARTITION BY record_id) THEN '23505'
                WHEN payer IS NOT NULL AND payer NOT IN (SELECT account_id FROM bank_accounts)
                  OR payee IS NOT NULL AND payee NOT IN (SELECT account_id FROM bank_accounts)
                THEN '23503'
           END AS failure
    FROM offered
)
SELECT statement_id, count(*) AS row_count, count(failure) AS bad_rows, bad_rows = 0 AS accepted,
       arg_min(failure, change_id) FILTER (failure IS NOT NULL) AS sqlstate
FROM judged
GROUP BY statement_id
