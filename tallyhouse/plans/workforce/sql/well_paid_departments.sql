SELECT dept_id, dept_name, sum(salary)::DOUBLE / count(salary) AS avg_salary
FROM employees JOIN departments USING (dept_id)
GROUP BY ALL
HAVING avg_salary > 50000
