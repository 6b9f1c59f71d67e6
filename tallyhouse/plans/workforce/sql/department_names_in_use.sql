SELECT DISTINCT department, EXISTS (FROM departments WHERE dept_name = department) AS is_known
FROM employees
