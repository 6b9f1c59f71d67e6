WITH writes AS (
    SELECT DISTINCT change_id, action, record_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'employees' AND action IN ('INSERT', 'UPDATE')
)
SELECT change_id, action,
       CASE WHEN doc IS NULL
              OR json_type(doc, '$.dept_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
              OR json_type(doc, '$.salary') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
              OR (doc ->> 'salary') IS NOT NULL
                 AND TRY_CAST(doc ->> 'salary' AS DECIMAL(10, 2)) IS NULL THEN 'unreadable'
            WHEN action = 'UPDATE' AND emp_id IS NULL THEN 'not_visible'
            WHEN if(json_exists(doc, '$.dept_id'), doc ->> 'dept_id', dept_id::VARCHAR) = '101'
            THEN 'written'
            ELSE 'check_failed' END AS outcome,
       (CASE WHEN outcome <> 'written' THEN NULL
             WHEN json_exists(doc, '$.salary') THEN TRY_CAST(doc ->> 'salary' AS DECIMAL(10, 2))
             WHEN action = 'UPDATE' THEN visible.salary
             ELSE 40000 END)::DECIMAL(10, 2) AS salary
FROM writes
LEFT JOIN (FROM employees WHERE dept_id = 101) visible
    ON if(action = 'UPDATE', record_id, NULL) = emp_id::VARCHAR
