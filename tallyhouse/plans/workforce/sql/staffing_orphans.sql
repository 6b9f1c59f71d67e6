SELECT 'Employee without department' AS record_status, emp_id,
       first_name || ' ' || last_name AS emp_name
FROM employees ANTI JOIN departments USING (dept_id)
UNION ALL BY NAME
SELECT 'Department without employees' AS record_status, dept_id, dept_name
FROM departments ANTI JOIN employees USING (dept_id)
