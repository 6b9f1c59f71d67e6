SELECT department, count(*) AS total_employees, sum(salary)::DOUBLE / count(salary) AS avg_salary,
       max(salary) AS greatest_value, min(salary) AS least_value,
       max(first_name || ' ' || last_name) AS max_name,
       first(emp_id ORDER BY salary DESC, emp_id) FILTER (salary IS NOT NULL) AS top_earner_id
FROM employees
GROUP BY ALL
