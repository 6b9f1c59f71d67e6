WITH updates AS (
    SELECT DISTINCT change_id, record_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'employees' AND action = 'UPDATE'
), latest AS (
    SELECT record_id,
           arg_max(doc, change_id) FILTER (json_exists(doc, '$.manager_id')) AS for_manager,
           arg_max(doc, change_id) FILTER (json_exists(doc, '$.email')) AS for_email,
           arg_max(doc, change_id) FILTER (json_exists(doc, '$.hire_date')) AS for_date
    FROM updates
    WHERE ((doc ->> 'manager_id') IS NULL
           OR (doc -> 'manager_id')::VARCHAR = TRY_CAST(doc ->> 'manager_id' AS BIGINT)::VARCHAR)
      AND (doc ->> 'hire_date') IS NOT DISTINCT FROM TRY_CAST(doc ->> 'hire_date' AS DATE)::VARCHAR
    GROUP BY record_id
), corrected AS (
    SELECT emp_id,
           if(for_manager IS NULL, manager_id, (for_manager ->> 'manager_id')::BIGINT)
               AS manager_id,
           if(for_email IS NULL, email, for_email ->> 'email') AS email,
           if(for_date IS NULL, hire_date, (for_date ->> 'hire_date')::DATE) AS hire_date
    FROM employees LEFT JOIN latest ON record_id = emp_id::VARCHAR
)
SELECT c.*,
       (c.manager_id, c.email, c.hire_date) IS DISTINCT FROM (e.manager_id, e.email, e.hire_date)
           AS changed
FROM corrected c JOIN employees e USING (emp_id)
