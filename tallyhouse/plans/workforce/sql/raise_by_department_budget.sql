SELECT emp_id, d.dept_id AS matched_dept_id, salary AS old_salary,
       round(salary * if(d.dept_id IS NULL, 1.0, if(budget > 100000, 1.1, 1.05)), 2)::DECIMAL(18, 2)
           AS new_salary
FROM employees LEFT JOIN departments d ON dept_name = department
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY d.dept_id) = 1
