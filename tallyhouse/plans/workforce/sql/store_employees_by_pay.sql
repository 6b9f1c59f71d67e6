SELECT dept_id, salary, emp_id, first_name || ' ' || last_name AS emp_name FROM employees
