SELECT emp_id, if(status = 'Inactive', 'archive', 'employees') AS stored_in, first_name, last_name,
       department, salary, hire_date, status
FROM employees
