WITH changes AS (
    SELECT DISTINCT change_id, table_name, action, record_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes
)
SELECT 'blocked' AS search, * EXCLUDE (doc) FROM changes WHERE (doc ->> 'status') = 'blocked'
UNION ALL
SELECT 'active_usd', * EXCLUDE (doc) FROM changes
WHERE (doc ->> 'currency') = 'USD' AND (doc -> 'is_active')::VARCHAR = 'true'
UNION ALL
SELECT 'email_cleared', * EXCLUDE (doc) FROM changes WHERE json_type(doc, '$.email') = 'NULL'
