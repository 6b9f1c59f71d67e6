SELECT emp_id, department, salary AS old_salary,
       if(department = 'Sales', round(salary * 1.15, 2), salary + 5000)::DECIMAL(18, 2)
           AS new_salary,
       status AS old_status, if(department = 'Sales', 'Promoted', status) AS new_status
FROM employees
WHERE department IN ('Sales', 'IT')
