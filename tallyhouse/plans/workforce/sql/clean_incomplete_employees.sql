SELECT emp_id,
       if(salary IS NULL OR salary < 40000 AND hire_date > DATE '2023-01-01', 'DELETE', 'UPDATE')
           AS action,
       salary, if(action = 'UPDATE', 'Unassigned', NULL) AS new_department
FROM employees
WHERE department IS NULL OR salary IS NULL
