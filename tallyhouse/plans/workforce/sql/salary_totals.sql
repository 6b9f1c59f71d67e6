SELECT max(salary) AS max_salary, min(salary) AS min_salary, sum(salary) AS total_payroll
FROM employees
