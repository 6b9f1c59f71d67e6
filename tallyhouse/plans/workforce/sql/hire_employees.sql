WITH inserts AS (
    SELECT DISTINCT change_id,
        CASE WHEN json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT' THEN new_values END AS doc
    FROM row_changes WHERE table_name = 'employees' AND action = 'INSERT'
), offered AS (
    SELECT *, doc ->> 'first_name' AS first_name, doc ->> 'last_name' AS last_name,
           if(json_exists(doc, '$.department'), doc ->> 'department', 'General') AS department,
           if(json_exists(doc, '$.status'), doc ->> 'status', 'Active') AS status,
           if(json_exists(doc, '$.salary'), doc ->> 'salary', '40000') AS salary_text,
           TRY_CAST(salary_text AS DECIMAL(10, 2)) AS salary,
           doc ->> 'hire_date' AS date_text, TRY_CAST(date_text AS DATE) AS hire_date
    FROM inserts WHERE doc IS NOT NULL
)
SELECT change_id,
       (SELECT coalesce(max(emp_id), 0) FROM employees) + row_number() OVER (ORDER BY change_id)
           AS emp_id,
       first_name || ' ' || last_name AS full_name, department, salary, hire_date, status
FROM offered
WHERE coalesce(json_type(doc, '$.salary'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND (salary_text IS NULL) = (salary IS NULL)
  AND date_text IS NOT DISTINCT FROM hire_date::VARCHAR
  AND greatest(length(first_name), length(last_name), length(department), 0) <= 50
  AND coalesce(length(status), 0) <= 20
