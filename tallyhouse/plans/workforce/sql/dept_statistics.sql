SELECT dept_name, count(emp_id) AS employee_count,
       sum(salary)::DOUBLE / count(salary) AS avg_salary,
       max(salary) AS maximum_salary, min(salary) AS minimum_salary
FROM departments LEFT JOIN employees USING (dept_id)
GROUP BY ALL
