SELECT dept_id, dept_name, location, emp_id, first_name || ' ' || last_name AS emp_name, salary
FROM employees RIGHT JOIN departments USING (dept_id)
