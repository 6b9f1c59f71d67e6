SELECT emp_id, first_name || ' ' || last_name AS full_name, department,
       (SELECT sum(hours_worked)::DOUBLE / count(hours_worked)
        FROM assignments WHERE employee_id = emp_id) AS avg_hours,
       rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS rank_in_dept
FROM employees
