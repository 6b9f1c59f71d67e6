WITH updates AS (
    SELECT DISTINCT change_id, record_id AS transaction_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'bank_transactions' AND action = 'UPDATE'
), sound AS (
    SELECT *, json_exists(doc, '$.status') AS sets_status, doc ->> 'status' AS new_status,
           json_exists(doc, '$.completed_at') AS sets_time, doc ->> 'completed_at' AS text,
           TRY_CAST(text AS TIMESTAMPTZ) AS new_time
    FROM updates
    WHERE (sets_status OR sets_time)
      AND (NOT sets_status OR new_status IN ('pending', 'completed', 'failed', 'reversed'))
      AND (text IS NULL OR new_time IS NOT NULL
           AND regexp_full_match(text, '\d{4}-..-..T([01].|2[0-3]):..:[\d.]+(Z|[+-]..:..)'))
)
SELECT transaction_id, t.status AS old_status,
       coalesce(arg_max(new_status, change_id) FILTER (sets_status), t.status) AS status,
       if(bool_or(sets_time), arg_max_null(new_time, change_id) FILTER (sets_time),
          t.completed_at) AS completed_at,
       count(*) AS updates
FROM bank_transactions t JOIN sound USING (transaction_id)
GROUP BY transaction_id, t.status, t.completed_at
