SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary, dept_name,
       row_number() OVER (ORDER BY salary DESC, emp_id) AS position
FROM employees JOIN departments USING (dept_id)
WHERE salary > 55000
