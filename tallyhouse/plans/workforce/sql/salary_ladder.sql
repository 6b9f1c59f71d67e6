SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary,
       row_number() OVER (ORDER BY salary DESC NULLS FIRST, emp_id) AS position
FROM employees
