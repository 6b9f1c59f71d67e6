WITH RECURSIVE lines AS (
    SELECT emp_id, if(manager_id IS NULL, 'rooted', 'broken') AS state, emp_id AS top_emp_id,
           0 AS depth
    FROM employees e ANTI JOIN employees m ON m.emp_id = e.manager_id
    UNION ALL
    SELECT e.emp_id, state, top_emp_id, depth + 1
    FROM lines JOIN employees e ON e.manager_id = lines.emp_id
)
SELECT emp_id, coalesce(state, 'loop') AS state, top_emp_id, depth
FROM employees LEFT JOIN lines USING (emp_id)
