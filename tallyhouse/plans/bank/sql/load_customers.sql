WITH inserts AS (
    SELECT DISTINCT change_id, record_id AS customer_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'bank_customers' AND action = 'INSERT'
), checked AS (
    SELECT change_id, customer_id, doc ->> 'iin' AS iin,
           if(json_exists(doc, '$.status'), doc ->> 'status', 'active') AS status,
           if(json_exists(doc, '$.daily_limit_kzt'), doc ->> 'daily_limit_kzt', '500000') AS raw,
           TRY_CAST(raw AS DECIMAL(18, 2)) AS daily_limit_kzt,
           CASE WHEN doc IS NULL OR json_type(doc, '$.daily_limit_kzt')
                     NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN '22P02'
                WHEN length(iin) > 12 OR length(status) > 10 THEN '22001'
                WHEN raw IS NOT NULL AND daily_limit_kzt IS NULL THEN '22003'
                WHEN (customer_id || iin || (doc ->> 'full_name') || status) IS NULL THEN '23502'
           END AS failure
    FROM inserts
), judged AS (
    SELECT *,
           CASE WHEN failure IS NOT NULL THEN failure
                WHEN customer_id IN (SELECT customer_id FROM bank_customers)
                  OR iin IN (SELECT iin FROM bank_customers)
                  OR change_id > min(change_id) OVER (PARTITION BY failure, customer_id)
                  OR change_id > min(change_id) OVER (PARTITION BY failure, iin) THEN '23505'
           END AS sqlstate
    FROM checked
)
SELECT change_id, sqlstate, if(sqlstate IS NULL, status, NULL) AS status,
       if(sqlstate IS NULL, daily_limit_kzt, NULL) AS daily_limit_kzt
FROM judged
