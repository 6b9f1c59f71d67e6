SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary, dept_id, dept_name, location
FROM employees LEFT JOIN departments USING (dept_id)
