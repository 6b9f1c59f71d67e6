SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary, dept_name, location,
       if(salary > 60000, 'High', if(salary >= 50000, 'Medium', 'Low')) AS salary_level
FROM employees JOIN departments USING (dept_id)
